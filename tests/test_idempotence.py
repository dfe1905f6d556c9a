"""Re-applying the same refresh leaves the feature store and the experiment ledger unchanged."""

import os
import tempfile


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_on_demand_history_ignores_other_applicants(spark, data_root):
    from pyspark.sql import functions as F

    from lendscope.plans.features import on_demand_history, requested_ids
    from lendscope.sources.tables import Tables

    data_dir = os.path.join(data_root, "sf0.01")
    full = Tables(spark, data_dir)
    ids = requested_ids(full["score_requests"])
    keep = [r.SK_ID_CURR for r in ids.collect()]

    class OnlyRequested(Tables):
        """The same tables with every other applicant's history removed."""

        def __getitem__(self, name):
            df = super().__getitem__(name)
            if name == "bureau_balance":
                owners = super().__getitem__("bureau").filter(F.col("SK_ID_CURR").isin(keep)).select("SK_ID_BUREAU")
                return df.join(owners.distinct(), "SK_ID_BUREAU", "left_semi")
            if "SK_ID_CURR" in df.columns and name != "score_requests":
                return df.filter(F.col("SK_ID_CURR").isin(keep))
            return df

    a = _rows(on_demand_history(full, ids))
    b = _rows(on_demand_history(OnlyRequested(spark, data_dir), ids))
    assert a == b
    assert len(a) == len(keep)
