"""Feature engineering queries: features, dataset splits and encodings."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, posexplode

from tallyline.ml.preparation import FEATURES_COL, vectorisation_stage
from tallyline.operators import ad_features as feature_operators
from tallyline.operators import encoding, splits, statistics
from tallyline.operators.ad_features import FEATURES
from tallyline.plans import training_sets
from tallyline.queries.sql_parts import build_not_missing_condition
from tallyline.sources.files import scratch_folder
from tallyline.sources.tables import AD_EVENTS, CTR_TRAIN, FLOWER_SAMPLES, TAXI_TRIPS


def ad_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model features and the observed click-through rate per ad and pricing model."""
    return feature_operators.build_ad_features(AD_EVENTS.load(spark, data_dir))


AD_FEATURES_SQL = """
SELECT ad_id, ad_cost_type, max(target_audience_count) AS target_audience_count, max(has_video) AS has_video,
       if(ad_cost_type = 'CPM', 1, 0) AS is_cpm, if(ad_cost_type = 'CPC', 1, 0) AS is_cpc,
       max(ad_cost) AS ad_cost, (max(date) - min(date))::INTEGER AS day_count,
       count(*) FILTER (event = 'click') / nullif(count(*) FILTER (event = 'view'), 0) AS ctr
FROM ad_events GROUP BY ad_id, ad_cost_type
"""


def build_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ad features as train, test and validate splits, and return their union."""
    output_dir = scratch_folder(spark, "training-sets")
    return training_sets.union_splits(
        training_sets.build_training_sets(
            spark, AD_EVENTS.path_in(data_dir), output_dir
        )
    )


def split_ads_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the event log by ``ad_id`` and return each ad's split and event count."""
    events = splits.with_split(
        AD_EVENTS.load(spark, data_dir), splits.TRAIN_TEST_VALIDATE_WEIGHTS, key="ad_id"
    )
    return events.groupBy("ad_id", "split").agg(count("*").alias("events"))


def assemble_ctr_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble feature vectors for training ads with no missing features, exploded to one row per element."""
    assembled = vectorisation_stage(FEATURES).transform(CTR_TRAIN.load(spark, data_dir))
    return assembled.select(
        "ad_id", posexplode(vector_to_array(FEATURES_COL)).alias("position", "value")
    )


ASSEMBLE_CTR_FEATURES_SQL = f"""
SELECT ad_id, unnest(range(6))::INTEGER AS position,
       unnest([target_audience_count, has_video, is_cpm, is_cpc, ad_cost, day_count]::DOUBLE[]) AS value
FROM ctr_train WHERE {build_not_missing_condition(*FEATURES)}
"""


def audience_quantile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the training ads into deciles by audience size."""
    ads = CTR_TRAIN.load(spark, data_dir).select("ad_id", "target_audience_count")
    return encoding.with_quantile_bucket(ads, "target_audience_count")


def index_species_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each flower's species as a label index, with 0 for the most frequent species."""
    flowers = FLOWER_SAMPLES.load(spark, data_dir).select("sample_id", "species")
    return encoding.index_labels(flowers, "species", "type")


INDEX_SPECIES_LABELS_SQL = """
SELECT sample_id, species, type FROM flower_samples LEFT JOIN (
    SELECT species, (row_number() OVER (ORDER BY count(*) DESC, species) - 1)::INTEGER AS type
    FROM flower_samples WHERE species IS NOT NULL GROUP BY species
) USING (species)
"""


def distinct_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of the categorical columns in the trip and ad event tables."""
    trip_values = statistics.get_distinct_values(
        TAXI_TRIPS.load(spark, data_dir), ["payment_type"]
    )
    ad_values = statistics.get_distinct_values(
        AD_EVENTS.load(spark, data_dir), ["event", "platform", "ad_cost_type"]
    )
    return trip_values.unionByName(ad_values)


DISTINCT_CATEGORY_VALUES_SQL = """
SELECT 'payment_type' AS column_name, payment_type AS value FROM taxi_trips
UNION SELECT 'event', event FROM ad_events
UNION SELECT 'platform', platform FROM ad_events
UNION SELECT 'ad_cost_type', ad_cost_type FROM ad_events
"""
