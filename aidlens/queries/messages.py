"""Queries that read, validate, clean and aggregate the labelled messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, concat_ws

from aidlens.functions.labels import SEPARATOR
from aidlens.functions.values import MISSING_MARKERS
from aidlens.operators import messages, topics
from aidlens.operators.joins import skew_aware_join
from aidlens.operators.partitioning import repartition_small_input
from aidlens.plans.message_etl import rejected_categories, store_clean_messages
from aidlens.schemas import LABELS, MESSAGES
from aidlens.sources.csv import read_csv, write_csv
from aidlens.sources.inputs import read_input, read_inputs
from aidlens.sources.store import StoredTable
from aidlens.workspace import scratch_folder


def raw_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "messages", "message_categories")


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.clean_messages(*raw_tables(spark, data_dir))


def stored_clean_table(spark: SparkSession, data_dir: str) -> StoredTable:
    return store_clean_messages(
        *raw_tables(spark, data_dir), scratch_folder(spark, "messages")
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the messages through CSV, preserving the text and converting missing-value markers to null."""
    csv_dir = scratch_folder(spark, "messages-csv")
    write_csv(read_input(spark, data_dir, "messages"), csv_dir)
    return messages.nullify_missing_markers(read_csv(spark, csv_dir, MESSAGES))


CSV_SCAN_SQL = f"""
SELECT id, {", ".join(f"CASE WHEN {c} NOT IN {MISSING_MARKERS} THEN {c} END AS {c}" for c in messages.TEXT_COLUMNS)}
FROM messages
"""

WELL_FORMED_CATEGORIES_SQL = f"""
SELECT id, list_transform(string_split(categories, ';'), lambda item: right(item, 1)::INT) AS digits
FROM message_categories
WHERE regexp_full_match(categories, '{";".join(f"{label}-[0-9]" for label in LABELS)}')
"""

LABEL_LIST_SQL = f"SELECT unnest({list(LABELS)}) AS label, unnest(range(1, {len(LABELS) + 1}))::INT AS label_position"

# `clean` is the clean table with its label values as a list. `cells` explodes each row into one row per label.
CLEAN_CTES = f"""
label_list AS ({LABEL_LIST_SQL}),
clean AS MATERIALIZED (
    SELECT row_number() OVER () AS row_key, digits[1] != 2 AS is_valid, *
    FROM (SELECT DISTINCT * FROM ({CSV_SCAN_SQL}) JOIN ({WELL_FORMED_CATEGORIES_SQL}) USING (id))
),
cells AS (
    SELECT *, unnest(digits) AS digit, unnest({list(LABELS)}) AS label,
           generate_subscripts(digits, 1)::INT AS label_position
    FROM clean
),
training_cells AS (
    SELECT * FROM cells WHERE is_valid QUALIFY sum(digit) OVER (PARTITION BY label) > 0
)
"""

CLEAN_MESSAGES_SQL = f"""
WITH {CLEAN_CTES}
SELECT id, message, original, genre, {", ".join(f"digits[{n}] AS {label}" for n, label in enumerate(LABELS, 1))}
FROM clean
"""


def join_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the raw messages to their annotations on ``id``, without any cleaning."""
    messages_df, categories_df = raw_tables(spark, data_dir)
    return skew_aware_join(repartition_small_input(messages_df), categories_df, ["id"])


JOIN_LABELS_SQL = "SELECT id, message, original, genre, categories FROM messages JOIN message_categories USING (id)"


def message_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that are unmatched or fan out when joining messages to annotations."""
    return messages.audit_join_keys(*raw_tables(spark, data_dir))


MESSAGE_JOIN_AUDIT_SQL = """
SELECT id, coalesce(m.n, 0) AS message_rows, coalesce(c.n, 0) AS category_rows,
       message_rows * category_rows AS joined_rows,
       CASE WHEN m.n IS NULL THEN 'no_message' WHEN c.n IS NULL THEN 'no_categories' ELSE 'multiplied' END AS problem
FROM (SELECT id, count(*) AS n FROM messages GROUP BY id) m
FULL JOIN (SELECT id, count(*) AS n FROM message_categories GROUP BY id) c USING (id)
WHERE m.n IS DISTINCT FROM 1 OR c.n IS DISTINCT FROM 1
"""


def validate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the malformed category strings with their rejection reasons."""
    rejected_table = rejected_categories(spark, scratch_folder(spark, "validation"))
    rejected_table.replace(
        messages.malformed_categories(read_input(spark, data_dir, "message_categories"))
    )
    return rejected_table.read()


VALIDATE_CATEGORIES_SQL = f"""
WITH split AS (
    SELECT id, categories, CASE WHEN categories != '' THEN string_split(categories, ';') ELSE [] END AS items
    FROM message_categories
), checked AS (
    SELECT id, categories, len(items)::INT AS item_count,
           CASE WHEN item_count = {len(LABELS)} THEN list_position(
               list_transform(items, lambda item, n: regexp_full_match(item, {list(LABELS)}[n] || '-[0-9]')), false
           ) END AS bad_position
    FROM split
)
SELECT id, categories,
       CASE item_count WHEN 0 THEN 'missing' WHEN {len(LABELS)} THEN 'bad_item' ELSE 'item_count' END AS reason,
       item_count, bad_position
FROM checked
WHERE item_count != {len(LABELS)} OR bad_position IS NOT NULL
"""


def first_row_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the label names from the first labelled message and count the rows that match each one."""
    return messages.discover_labels(*raw_tables(spark, data_dir))


FIRST_ROW_LABELS_SQL = """
WITH candidates AS (
    SELECT row_number() OVER (ORDER BY id, categories) AS n, string_split(categories, ';') AS items
    FROM message_categories
    WHERE categories != '' AND id IN (SELECT id FROM messages)
), named AS (
    SELECT n, generate_subscripts(items, 1)::INT AS label_position, left(unnest(items), -2) AS label FROM candidates
)
SELECT label_position, label, count(*) AS agreeing_rows FROM named GROUP BY ALL HAVING min(n) = 1
"""


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that have conflicting annotations for the same message."""
    return messages.conflicting_labels(
        read_input(spark, data_dir, "message_categories")
    )


LABEL_CONFLICTS_SQL = f"""
SELECT id, label, count(*) AS versions, count(*) FILTER (digit > 0) AS positive_versions,
       min(digit) AS lowest_digit, max(digit) AS highest_digit
FROM (
    SELECT id, unnest({list(LABELS)}) AS label, unnest(digits) AS digit
    FROM (SELECT DISTINCT * FROM ({WELL_FORMED_CATEGORIES_SQL}))
)
GROUP BY ALL
HAVING count(DISTINCT digit) > 1
"""


def corpus_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message counts and label totals per genre from the stored clean table."""
    return topics.genre_overview(stored_clean_table(spark, data_dir).read())


CORPUS_OVERVIEW_SQL = f"""
WITH {CLEAN_CTES}
SELECT genre, label, label_position, count(message) AS message_count, sum(digit)::BIGINT AS label_sum
FROM cells WHERE genre IS NOT NULL GROUP BY ALL
"""


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages in each genre."""
    return topics.genre_totals(clean_table(spark, data_dir)).select(
        "genre", "message_count"
    )


GENRE_COUNTS_SQL = f"""
WITH {CLEAN_CTES} SELECT genre, count(message) AS message_count FROM clean WHERE genre IS NOT NULL GROUP BY genre
"""


def label_sums_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus overview in wide format: one row per genre with its message count and one column per label."""
    return topics.genre_totals(clean_table(spark, data_dir))


LABEL_SUMS_BY_GROUP_SQL = f"""
SELECT genre, count(message) AS message_count, {", ".join(f"sum({label})::BIGINT AS {label}" for label in LABELS)}
FROM ({CLEAN_MESSAGES_SQL}) WHERE genre IS NOT NULL GROUP BY genre
"""


def label_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each label's total with and without invalid rows, and flag the labels usable for training."""
    return topics.compute_label_totals(clean_table(spark, data_dir))


LABEL_TOTALS_SQL = f"""
WITH {CLEAN_CTES}, totals AS (
    SELECT label, label_position, coalesce(sum(digit), 0)::BIGINT AS total_all,
           coalesce(sum(digit) FILTER (is_valid), 0)::BIGINT AS total_valid
    FROM label_list LEFT JOIN cells USING (label, label_position) GROUP BY ALL
)
SELECT *, total_valid > 0 AS kept,
       CASE WHEN kept THEN count(*) FILTER (total_valid > 0) OVER (ORDER BY label_position) END::INT AS model_position
FROM totals
"""


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid message with its targets, excluding labels that have no valid positive examples."""
    training_df, labels = topics.prepare_training_set(clean_table(spark, data_dir))
    return training_df.select(
        "id",
        "message",
        concat_ws("", *labels).alias("targets"),
        array_join("topics", SEPARATOR).alias("positive_labels"),
    )


TRAINING_SET_SQL = f"""
WITH {CLEAN_CTES}, packed AS (
    SELECT row_key, string_agg(digit, '' ORDER BY label_position) AS targets,
           string_agg(label, ';' ORDER BY label_position) FILTER (digit > 0) AS positive_labels
    FROM training_cells GROUP BY row_key
)
SELECT id, message, coalesce(targets, '') AS targets, coalesce(positive_labels, '') AS positive_labels
FROM clean LEFT JOIN packed USING (row_key) WHERE is_valid
"""


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise label correlations, which independent per-label classifiers ignore."""
    return topics.correlate_labels(
        topics.filter_valid_rows(clean_table(spark, data_dir)), LABELS
    )


LABEL_CORRELATIONS_SQL = f"""
WITH {CLEAN_CTES}, flags AS (
    SELECT a.label AS label_a, b.label AS label_b,
           digits[a.label_position] > 0 AS has_a, digits[b.label_position] > 0 AS has_b
    FROM label_list a JOIN label_list b ON a.label_position < b.label_position LEFT JOIN clean ON is_valid
)
SELECT label_a, label_b, count(*) FILTER (has_a) AS rows_a, count(*) FILTER (has_b) AS rows_b,
       count(*) FILTER (has_a AND has_b) AS rows_both, nullif(corr(has_a::INT, has_b::INT), 'NaN') AS correlation
FROM flags GROUP BY ALL
"""


QUERIES = (
    csv_scan,
    join_labels,
    message_join_audit,
    validate_categories,
    first_row_labels,
    label_conflicts,
    corpus_overview,
    genre_counts,
    label_sums_by_group,
    label_totals,
    training_set,
    label_correlations,
)
