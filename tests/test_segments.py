"""Jobs that use, compare and follow segments."""

import datetime

import pytest

from tabseg.operators import cluster
from tabseg.plans import jobs

from fixtures import blobs


def test_fits_with_several_counts_share_one_copy_of_the_rows(spark, tmp_dir, monkeypatch):
    ft = jobs.prepare_features(blobs(spark, 300), "g", tmp_dir)
    alone = [ft.fit("KMeans", k, 3).centres() for k in (2, 3)]
    laid_out, by_value = [], cluster.by_value
    monkeypatch.setattr(cluster, "by_value", lambda *args: laid_out.append(args) or by_value(*args))
    assert [fitted.centres() for fitted, _ in ft.fit_each((2, 3), 3)] == alone
    assert len(laid_out) == 1
