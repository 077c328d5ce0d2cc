"""Table profiling for choosing keys, look-back windows and storage layouts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightload.functions.policies import LOOKBACK_DAYS
from nightload.functions.text import trim_to_null
from nightload.reports.sales import UNGROUPED

# Each HyperLogLog sketch has 2^14 registers: at most 16 KB, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# Placeholder ids for missing and walk-in customers.
ANONYMOUS_CUSTOMER_IDS = (0, 1)

# Days between a document's sale date and its last modification.
EDIT_LAG_EXPR = "datediff(to_date(greatest(created_at, modified_at)), sale_date)"


def profile_table(rows: DataFrame) -> DataFrame:
    """Return one row with ``column_names`` and counts of rows, distinct rows and null cells."""
    null_count = " + ".join(f"int(`{column}` IS NULL)" for column in rows.columns)
    return (
        rows.groupBy(*rows.columns)
        .agg(F.expr("count(*) AS _copies"))
        .select(
            F.lit(",".join(rows.columns).lower()).alias("column_names"),
            F.expr("coalesce(sum(_copies), 0) AS row_count"),
            F.expr("count(*) AS distinct_rows"),
            F.expr(f"coalesce(sum(_copies * ({null_count})), 0) AS null_cells"),
        )
    )


def profile_candidate_keys(
    rows: DataFrame, candidates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count rows, rows with nulls and approximate distinct values per candidate key in one scan."""
    input_exprs, metric_exprs = [], []
    for i, (name, columns) in enumerate(candidates.items()):
        quoted_columns = [f"`{column}`" for column in columns]
        null_checks = [f"{quoted_column} IS NULL" for quoted_column in quoted_columns]
        # xxhash64 skips nulls, so include the null indicators in the hash.
        input_exprs.append(
            f"xxhash64({', '.join(quoted_columns + null_checks)}) AS hash{i}"
        )
        input_exprs.append(f"{' OR '.join(null_checks)} AS has_null{i}")
        metric_exprs.append(
            f"""struct('{name}' AS candidate, count(*) AS row_count,
                count_if(has_null{i}) AS null_rows,
                hll_sketch_estimate(hll_sketch_agg(hash{i}, {HLL_LG_CONFIG_K})) AS approx_distinct)"""
        )
    # The inline generator keeps the hashing in compiled code, outside the aggregate.
    hashed = rows.selectExpr(f"inline(array(struct({', '.join(input_exprs)})))")
    return hashed.selectExpr(f"array({', '.join(metric_exprs)}) AS figures").select(
        F.inline("figures")
    )


def build_customer_sketches(tickets: DataFrame, services: DataFrame) -> DataFrame:
    """Count tickets and build an HLL sketch of customer ids per chain and ``sale_month``.

    Anonymous customers are excluded.
    """
    groups = services.select(
        "service_id", trim_to_null("group_name").alias("group_name")
    )
    return (
        tickets.filter(
            f"sale_date IS NOT NULL AND customer_id NOT IN {ANONYMOUS_CUSTOMER_IDS}"
        )
        .join(groups, "service_id", "left")
        .fillna({"group_name": UNGROUPED})
        .groupBy("group_name", F.expr("trunc(sale_date, 'month') AS sale_month"))
        .agg(
            F.expr("count(*) AS tickets"),
            F.expr(f"hll_sketch_agg(customer_id, {HLL_LG_CONFIG_K}) AS customers"),
        )
    )


def estimate_customers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per chain by month, by year and overall."""
    periods = "array(date_format(sale_month, 'yyyy-MM'), date_format(sale_month, 'yyyy'), 'all')"
    return (
        sketches.withColumn("period", F.expr(f"explode({periods})"))
        .groupBy("group_name", "period")
        .agg(
            F.expr("sum(tickets) AS tickets"),
            F.expr("hll_sketch_estimate(hll_union_agg(customers)) AS approx_customers"),
        )
    )


def compute_edit_lag_quantiles(
    tickets: DataFrame,
    group_by: str,
    percentiles: Sequence[int] = (50, 90, 99),
    look_back_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute quantiles of the days from sale to last modification, per value of ``group_by``.

    Lags are whole days, so their histogram is small and gives exact quantiles.
    """
    histogram = (
        tickets.withColumn("lag", F.expr(EDIT_LAG_EXPR))
        .filter("lag IS NOT NULL")
        .groupBy(group_by, "lag")
        .count()
    )
    group_window = Window.partitionBy(group_by)
    return (
        histogram.withColumns(
            {
                "so_far": F.sum("count").over(group_window.orderBy("lag")),
                "overall": F.sum("count").over(group_window),
            }
        )
        .groupBy(group_by)
        .agg(
            F.expr("sum(count) AS tickets"),
            F.expr(f"sum(if(lag > {look_back_days:d}, count, 0)) AS beyond_window"),
            *(
                F.expr(
                    f"min(lag) FILTER (WHERE so_far * 100 >= overall * {p}) AS p{p}_days"
                )
                for p in percentiles
            ),
        )
    )


def with_order_flag(rows: DataFrame, sort_by: Sequence[str]) -> DataFrame:
    """Add ``out_of_order``, true if a row sorts before the previous row in its Parquet file.

    Each window partition is a single file, whose size is bounded by the writer.
    """
    sort_key = F.struct(*sort_by)
    indexed = rows.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _place"
    )
    prev_key = F.lag(sort_key).over(Window.partitionBy("_file").orderBy("_place"))
    return indexed.select(
        *rows.columns, (sort_key < prev_key).eqNullSafe(True).alias("out_of_order")
    )
