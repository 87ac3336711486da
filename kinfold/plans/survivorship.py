"""Jobs that apply alternative survivorship strategies and report on survivorship outcomes."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.operators import survivorship
from kinfold.plans.build import Build
from kinfold.settings import DEFAULT_SETTINGS, Settings
from kinfold.sources.configuration import config_rows
from kinfold.sources.inputs import read_table


def attribute_rule_survivorship(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select golden values using the rule and preferred source configured for each attribute."""
    rules = config_rows(read_table(spark, input_dir, "attribute_rules"))
    members = Build.read(spark, input_dir, settings).contenders
    return survivorship.select_surviving_attributes(
        members, settings.with_attribute_rules(rules)
    )


def whole_address_survivorship(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select each customer's address from a single record to avoid mixing fields across sources."""
    return survivorship.select_surviving_addresses(
        Build.read(spark, input_dir, settings).members, settings
    )


def attribute_conflicts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List each customer's conflicting attributes, with the runner-up to the surviving value."""
    members = Build.read(spark, input_dir, settings).contenders
    return survivorship.find_attribute_conflicts(members, settings)


def survivor_source_share(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how often each source supplies a golden value and how often it overrides newer data."""
    members = Build.read(spark, input_dir, settings).contenders
    return survivorship.compute_survivor_source_share(members, settings)
