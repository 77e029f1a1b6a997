"""Boosted trees on viewers with a planted signal (made up for the test)."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest
from viewscope.operators.viewer_features import CATEGORICAL_FEATURES, FEATURE_COLUMNS, NUMERIC_FEATURES


@pytest.fixture(scope="module")
def planted() -> pd.DataFrame:
    """The favourite category follows sex and one numeric column follows age class, with some
    noise; the first word is different for nearly every viewer."""
    random = np.random.default_rng(1)
    n = 900
    frame = pd.DataFrame({"viewer_uid": np.arange(n)} | {c: "x" for c in CATEGORICAL_FEATURES}
                         | {c: random.random(n) for c in NUMERIC_FEATURES})
    male, age = random.integers(0, 2, n), random.integers(0, 4, n)
    frame["top_category"] = np.where(random.random(n) < 0.1, "Спорт", np.where(male == 1, "Авто", "Красота"))
    frame["top_word_1"] = [f"w{i}" for i in random.integers(0, 700, n)]
    frame["total_views"] = age + random.normal(0, 0.3, n)
    return frame.assign(male=male, age=age, weight=1.0, fold=np.arange(n) % 3)


def test_artefacts_follow_changed_input(spark, tmp_path):
    """Reversed age classes give new class weights, though no row count changes."""
    import os
    import shutil

    from tests.conftest import data_root
    from viewscope.plans.evaluation import class_weights

    source, folder = os.path.join(data_root(), "sf0.001"), str(tmp_path / "tables")
    os.makedirs(folder)
    for name in ("watch_events", "videos", "viewer_targets", "region_offsets", "author_blocklist", "stop_words", "title_lexicon"):
        shutil.copyfile(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    before = {r["age_class"]: r["n_viewers"] for r in class_weights(spark, folder).collect()}
    targets = pd.read_parquet(f"{source}/viewer_targets.parquet")
    targets["age_class"] = (3 - targets["age_class"]).astype("int32")
    targets.to_parquet(f"{folder}/viewer_targets.parquet", index=False)
    after = {r["age_class"]: r["n_viewers"] for r in class_weights(spark, folder).collect()}
    assert after == {3 - c: n for c, n in before.items()}
