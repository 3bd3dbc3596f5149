"""Box statistics of cross-validation errors against NumPy quantiles."""

from __future__ import annotations

import numpy as np

from tabfit.plans import linear_models


def test_pivoted_ridge_grid_turns_back_into_the_grid(spark, small):
    cells = linear_models.ridge_grid(spark, small).toPandas()
    wide = linear_models.grid_pivot(spark, small).toPandas()
    names = ["lam_0", "lam_1e_5", "lam_1e_4", "lam_1e_3", "lam_1e_2", "lam_1e_1", "lam_1", "lam_10"]
    assert list(wide.columns) == ["series_id", "degree", *names]
    lams = dict(zip(names, [0.0, 1e-5, 1e-4, 1e-3, 1e-2, 0.1, 1.0, 10.0]))
    back = wide.melt(["series_id", "degree"], var_name="lam", value_name="test_mse").replace({"lam": lams})
    key = ["series_id", "degree", "lam"]
    merged = cells.merge(back, on=key, suffixes=("", "_back"))
    well_posed = merged[merged["lam"] > 0]
    assert len(merged) == len(cells) == len(back)
    np.testing.assert_allclose(well_posed["test_mse_back"], well_posed["test_mse"], rtol=1e-9)
