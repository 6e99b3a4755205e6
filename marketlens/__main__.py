"""Run one named query over a folder of Parquet tables and save the result.

    python -m marketlens QUERY DATA_DIR OUTPUT [--format parquet|csv|orc] [--master local[*]]

The session reads ``spark.checkpoint.dir`` for its working files; on a cluster
set it to a shared folder in ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from marketlens.plans import addresses, customers, files, orders, posts, reach, retail, streams, text

QUERIES = {
    f.__name__: f
    for f in (
        orders.sales_by_city,
        orders.sales_report_sql,
        orders.join_lines_orders,
        orders.join_order_facts,
        orders.state_sales_window,
        orders.order_time_bucket,
        orders.filter_equals,
        orders.first_n,
        orders.order_messages,
        orders.product_strings,
        orders.product_id_valid,
        orders.product_id_invalid,
        orders.jdbc_snapshot_messages,
        orders.demand_forecast,
        customers.order_reconciliation,
        customers.customer_retention,
        customers.product_affinity,
        customers.cancellation_matching,
        customers.customer_segments,
        reach.customer_reach,
        retail.union_daily_files,
        retail.select_cast_alias,
        retail.with_columns,
        retail.invoice_amounts,
        retail.flat_discount,
        retail.tiered_discount,
        retail.undiscounted_lines,
        retail.date_parse,
        retail.date_arithmetic,
        retail.date_epoch_format,
        retail.load_stamps,
        retail.clean_columns,
        retail.price_outliers,
        addresses.distinct_departments,
        addresses.address_enrichment,
        addresses.address_postcode_repair,
        text.word_count,
        text.token_pairs,
        text.filter_contains,
        text.line_features,
        text.line_tokens,
        text.line_phrase_search,
        posts.post_parse,
        posts.struct_flatten,
        posts.filter_language,
        posts.hashtags,
        posts.post_payloads,
        posts.quarter_hour_label,
        posts.retweet_rate,
        posts.post_kpis,
        posts.post_kpi_window,
        posts.sort_by_slot,
        posts.default_event_date,
        posts.row_count,
        posts.phone_validation,
        posts.phone_check_sql,
        posts.json_parse,
        posts.global_view_sql,
        files.csv_sink_overwrite,
        files.csv_sink_append,
        files.orc_sink,
        files.table_scan,
        files.text_sink,
        streams.stream_values,
        streams.stream_envelope,
        streams.stream_offset_audit,
        streams.stream_post_kpis,
        streams.hashtag_window_stream,
        streams.hashtag_burst_stream,
        streams.tracked_term_stream,
        streams.stream_idempotent_delivery,
        streams.author_sessions_stream,
        streams.zipcode_stream_consumer,
        streams.stream_kpi_batches,
    )
}


def main(argv=None) -> None:
    """Parse the arguments, run the query and save its result."""
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=sorted(QUERIES))
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "orc"])
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"marketlens-{args.query}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = QUERIES[args.query](spark, args.data_dir)
    result.write.mode("errorifexists").format(args.format).option("header", "true").save(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
