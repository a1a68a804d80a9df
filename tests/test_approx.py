"""The approximate queries stay within their stated error of the exact answers."""

import numpy as np
import pandas as pd

from upshot import queries
from upshot.operators import diagnostics


def test_approximate_quartiles_are_data_values_of_the_right_rank(spark, data_root):
    units = queries.clean_trials(spark, f"{data_root}/sf0.01").cache()
    approx = diagnostics.covariate_balance_approx(units).collect()
    pdf = units.select("treatment", *[f"f{i}" for i in range(12)]).toPandas()
    for r in approx:
        values = np.sort(pdf.loc[pdf["treatment"] == r["treatment"], r["feature"]].to_numpy())
        n = len(values)
        assert r["n"] == n and r["min"] <= r["q1"] <= r["median"] <= r["q3"] <= r["max"]
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            lo = np.searchsorted(values, r[name], side="left") + 1
            hi = np.searchsorted(values, r[name], side="right")
            assert hi >= lo, "not a data value"
            # some rank of that value lies within 0.001 n of p n
            assert lo - 0.001 * n <= p * n <= hi + 0.001 * n
