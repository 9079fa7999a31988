"""Command line: ``python -m ticketlake`` (or through spark-submit).

    streams   run the silver and gold stream queries until stopped (or once)
    job NAME  run one batch job over a folder of tables and write its result
"""

import argparse
import sys

from pyspark.sql import SparkSession

from ticketlake.plans import enrichment, extraction, legacy, reports, silver
from ticketlake.sources.topic import stream_kafka, stream_messages
from ticketlake.streaming.receipts import CUMULATIVE, LATEST_BATCH, run_receipt_streams

# Batch jobs by name; each takes (spark, tables_folder).
JOBS = {
    "spend_by_supermarket_category": reports.spend_by_supermarket_category,
    "tickets_per_month": reports.tickets_per_month,
    "distinct_months": reports.distinct_months,
    "spend_by_supermarket": reports.spend_by_supermarket,
    "spend_by_supermarket_month": reports.spend_by_supermarket_month,
    "spend_by_category_month": reports.spend_by_category_month,
    "spend_by_product": reports.spend_by_product,
    "category_distribution": reports.category_distribution,
    "item_category_audit": reports.item_category_audit,
    "unparsed_amounts_report": reports.unparsed_amounts_report,
    "receipt_lines": reports.receipt_lines,
    "resent_receipts": reports.resent_receipts,
    "receipt_total_reconciliation": reports.receipt_total_reconciliation,
    "supermarket_name_variants": reports.supermarket_name_variants,
    "purchase_lag_by_month": reports.purchase_lag_by_month,
    "late_receipts_by_supermarket": reports.late_receipts_by_supermarket,
    "compare_product_prices": reports.compare_product_prices,
    "price_index_by_month": reports.price_index_by_month,
    "products_bought_together": reports.products_bought_together,
    "receipt_field_profile": reports.receipt_field_profile,
    "compact_silver": silver.compact_silver,
    "refresh_dashboard": silver.refresh_dashboard,
    "silver_from_topic_export": silver.silver_from_topic_export,
    "quarantine_corrupt_messages": silver.quarantine_corrupt_messages,
    "categorize_products": enrichment.categorize_products,
    "attach_categories": enrichment.attach_categories,
    "categorize_products_learned": enrichment.categorize_products_learned,
    "category_reply_audit": enrichment.category_reply_audit,
    "split_rejects": extraction.split_rejects,
    "replies_to_receipt_messages": extraction.replies_to_receipt_messages,
    "triage_images": extraction.triage_images,
    "image_format_report": extraction.image_format_report,
    "duplicate_images": extraction.duplicate_images,
    "upload_outcomes": extraction.upload_outcomes,
    "lexicon_agreement": enrichment.lexicon_agreement,
    "unique_receipts": legacy.unique_receipts,
    "migrate_legacy_silver": legacy.migrate_legacy_silver,
    "all_receipts": legacy.all_receipts,
    "combined_spend_by_supermarket_category": legacy.combined_spend_by_supermarket_category,
}

# Jobs that can report from a stored silver table instead of the topic.
SILVER_REPORTS = ("spend_by_supermarket_category", "tickets_per_month", "distinct_months", "spend_by_supermarket",
                  "category_distribution", "compact_silver", "refresh_dashboard")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ticketlake")
    sub = parser.add_subparsers(dest="command", required=True)

    streams = sub.add_parser("streams", help="run the silver and gold stream queries")
    source = streams.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="bootstrap servers of the receipt topic")
    source.add_argument("--export", help="folder holding receipt_messages.parquet files")
    streams.add_argument("--root", required=True, help="folder for silver, gold and checkpoints")
    streams.add_argument("--gold-mode", choices=[CUMULATIVE, LATEST_BATCH], default=CUMULATIVE)
    streams.add_argument("--once", action="store_true", help="process what is available, then stop")
    streams.add_argument("--max-offsets-per-trigger", type=int)

    job = sub.add_parser("job", help="run one batch job")
    job.add_argument("name", choices=sorted(JOBS))
    job.add_argument("--tables", required=True, help="folder of input tables (NAME.parquet)")
    job.add_argument("--silver", help=f"stored silver table to report from, for {', '.join(SILVER_REPORTS)}")
    job.add_argument("--out", required=True, help="Parquet folder for the result")

    args = parser.parse_args(argv)
    if args.command == "job" and args.silver and args.name not in SILVER_REPORTS:
        parser.error(f"{args.name} does not report from a silver table")
    spark = SparkSession.builder.appName(f"ticketlake-{args.command}").getOrCreate()
    if args.command == "streams":
        if args.kafka:
            messages = stream_kafka(spark, args.kafka, max_offsets_per_trigger=args.max_offsets_per_trigger)
        else:
            messages = stream_messages(spark, args.export)
        triggers = (None, None) if args.once else ("5 seconds", "30 seconds")
        run_receipt_streams(spark, messages, args.root, *triggers, gold_mode=args.gold_mode)
    else:
        options = {"silver_path": args.silver} if args.silver else {}
        JOBS[args.name](spark, args.tables, **options).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
