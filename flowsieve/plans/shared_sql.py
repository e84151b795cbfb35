"""DuckDB SQL fragments shared by multiple queries."""

from flowsieve.schema import FEATURES

FEATURE_LIST = ", ".join(FEATURES)
FEATURE_ARRAY = f"[{', '.join(f'{name}::DOUBLE' for name in FEATURES)}]"
FEATURE_SLOTS = f"(SELECT unnest({list(FEATURES)}) AS feature, unnest(range({len(FEATURES)}))::INT AS slot)"

# These checks filter a list because DuckDB evaluates isnan(column) against Parquet min/max
# statistics, which exclude NaN.
IS_FINITE = (
    f"(len(list_filter({FEATURE_ARRAY}, lambda x: isfinite(x))) = {len(FEATURES)})"
)
_HAS_NO_MISSING_VALUES = (
    f"(len(list_filter({FEATURE_ARRAY}, lambda x: NOT isnan(x))) = {len(FEATURES)})"
)
IS_USABLE = f"(raw_label IS NOT NULL AND {IS_FINITE})"
IS_COMPLETE = f"(raw_label IS NOT NULL AND {_HAS_NO_MISSING_VALUES})"

FAMILY = "lower(trim(raw_label, ' '))"
LABEL = f"({FAMILY} <> 'benign')::INT"

ALL_CAPTURES = """(
    SELECT * FROM flows
    UNION ALL BY NAME SELECT * FROM flows_narrow
    UNION ALL BY NAME SELECT * FROM syn_flows
)"""


def uniform_hash_sql(salt: str) -> str:
    """Build SQL that hashes the salted ``flow_id`` to a deterministic uniform value in [0, 1)."""
    return f"(('0x' || md5('{salt}:42:' || flow_id)[1:8])::BIGINT / 4294967296)"


SPLIT = f"CASE WHEN {uniform_hash_sql('split')} < 0.8 THEN 'train' ELSE 'test' END"


def clean_flows_sql(table: str) -> str:
    """Build SQL that deduplicates usable flows and adds ``family``, ``label`` and ``side``."""
    return f"""(
        SELECT *, {FAMILY} AS family, {LABEL} AS label, {SPLIT} AS side
        FROM (
            SELECT {FEATURE_LIST}, raw_label,
                   min(flow_id) AS flow_id, arg_min(capture_id, flow_id) AS capture_id
            FROM {table} WHERE {IS_USABLE} GROUP BY ALL
        )
    )"""


def unpivot_features_sql(table: str, *id_columns: str) -> str:
    """Build SQL that unpivots features into rows of ``id_columns``, ``feature`` and ``value``."""
    select_prefix = "".join(f"{column}, " for column in id_columns)
    return f"""(
        SELECT {select_prefix}unnest({list(FEATURES)}) AS feature, unnest({FEATURE_ARRAY}) AS value
        FROM {table}
    )"""


STD = "CASE WHEN min(value) < max(value) THEN stddev_samp(value) ELSE 0 END"
