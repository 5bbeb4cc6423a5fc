"""Data quality checks on each town's latest snapshots."""

from pyspark.sql import DataFrame, SparkSession

from placegraph.operators import quality, snapshots
from placegraph.plans.festival import FestivalData
from placegraph.sources.inputs import InputLocation
from placegraph.workspace import releases_stages


@releases_stages
def quality_unique_keys(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Count duplicate ids and, for shows, duplicate external ids."""
    return quality.check_unique_keys(FestivalData(spark, data_dir).raw())


@releases_stages
def quality_required_fields(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Count missing values in each required field."""
    return quality.check_required_fields(FestivalData(spark, data_dir).raw())


@releases_stages
def quality_foreign_keys(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Find venues referenced by cleaned shows but missing from cleaned venues, with the reason."""
    festival = FestivalData(spark, data_dir)
    raw_venues = festival.inputs.bronze("venues")
    return quality.find_missing_venues(
        festival.shows(), festival.venues(), snapshots.newest(raw_venues), raw_venues
    )


@releases_stages
def quality_ranges(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Count out-of-range coordinates, counts, prices and dates."""
    festival = FestivalData(spark, data_dir)
    return quality.check_ranges(festival.raw(), festival.towns)


@releases_stages
def quality_domains_formats(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Count invalid categories, town constants, formats, flags and bus line lists."""
    festival = FestivalData(spark, data_dir)
    return quality.check_domains_and_formats(festival.raw(), festival.towns)


@releases_stages
def quality_cross_field(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Find records that violate cross-field consistency rules."""
    return quality.check_cross_field_rules(
        FestivalData(spark, data_dir).raw(quality.CROSS_CHECKED_DATASETS)
    )


@releases_stages
def quality_expected_counts(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Check that each town has enough records, free shows, free parking and a large car park."""
    festival = FestivalData(spark, data_dir)
    return quality.check_expected_counts(festival.raw(), festival.towns)


@releases_stages
def category_distribution(spark: SparkSession, data_dir: InputLocation) -> DataFrame:
    """Compare each town's cleaned shows per category with the expected distribution."""
    return quality.check_category_distribution(FestivalData(spark, data_dir).shows())
