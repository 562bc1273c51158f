"""Groups of features, attributions against full enumeration, and the whole study."""

from __future__ import annotations

import numpy as np
import pytest

from panelkit.operators.clustering import cut_merges, ward_merges

SETTINGS = {"logistic": {"penalty": 0.001, "l1_ratio": 0.5}, "forest": {"trees": 30, "min_split": 2, "max_features": 2},
            "boosting": {"trees": 20, "min_split": 2, "max_features": 2, "learning_rate": 0.3, "subsample": 1.0}}


def test_one_merge_tree_gives_every_number_of_groups():
    points = np.array([[0.0], [10.0], [0.1], [10.3], [30.0]])
    merges = ward_merges(points)
    assert [cut_merges(merges, k) for k in (1, 2, 3, 4, 5, 9)] == [
        [0] * 5, [0, 0, 0, 0, 1], [0, 1, 0, 1, 2], [0, 1, 0, 2, 3], [0, 1, 2, 3, 4], [0, 1, 2, 3, 4]]
