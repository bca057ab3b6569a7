"""Outlines for the dashboard's maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathoflow.functions.outlines import simplified
from pathoflow.sources.tables import read_table

#: Largest distance, in degrees, by which a simplified outline may miss a dropped point.
TOLERANCE = 0.002


def catchment_areas(spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE) -> DataFrame:
    """Simplified ZIP outlines with the treatment plant that serves each, 'Other' if none is known."""
    outlines = (read_table(spark, data_dir, "zip_outlines").filter(F.col("geometry").isNotNull())
                .select("zip", simplified("geometry", tolerance).alias("outline")))
    plants = read_table(spark, data_dir, "zip_areas").select("zip", "treatment_plant").distinct()
    return (outlines.join(plants, "zip", "left")
            .select("zip", F.coalesce("treatment_plant", F.lit("Other")).alias("treatment_plant"),
                    "outline.geometry", "outline.points").distinct())
