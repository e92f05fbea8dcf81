"""Quarantine episodes that fail a hard data quality check so the rest of the series stays usable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showlens.operators.gates import flag_invalid_facts
from showlens.sources.warehouse import Warehouse


def quarantine_bad_facts(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write ``quarantined_facts`` (with failure reasons) and ``clean_facts``, and return the former."""
    invalid_facts = flag_invalid_facts(facts).filter(F.col("reasons").isNotNull())
    quarantined = warehouse.table("quarantined_facts").replace(invalid_facts)
    clean_facts = facts.join(quarantined, "episode_id", "left_anti").select(
        *facts.columns
    )
    warehouse.table("clean_facts").replace(clean_facts)
    return quarantined
