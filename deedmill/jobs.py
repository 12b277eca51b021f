"""Registry of jobs that run on a directory of input tables, keyed by name.

Each job takes the Spark session and the input directory and returns its result. Jobs that write
tables, files or models also accept `out_dir`. If it is omitted, they use scratch space that is
cleaned up when the application exits.
"""

from inspect import signature

from pyspark.sql import SparkSession

from deedmill.plans.downloads import archive, health, planning
from deedmill.plans.extracts import documents, fields, page_tables, page_text
from deedmill.plans.listings import captures, database, relevance, scrape, searches
from deedmill.plans.market import prices, titles
from deedmill.plans.models import (
    deed_type,
    page_templates,
    party_match,
    sale_price,
    source_language,
    word_alignment,
)
from deedmill.plans.parties import identities, mentions, networks, spellings
from deedmill.plans.quotes import messages
from deedmill.plans.register import deeds, history, quality
from deedmill.plans.translation import (
    frequent_values,
    memory,
    service_log,
    slices,
    tables,
    vocabulary,
)
from deedmill.sources.tables import ParquetTable
from deedmill.streaming import downloads, listings, translation
from deedmill.workspace import scratch_scope

_JOBS = (
    archive.pdf_download_archive,
    archive.pdf_content_store,
    health.download_host_health,
    planning.manifest_entries,
    planning.manifest_header_audit,
    planning.download_schedule,
    planning.pending_download_manifest,
    documents.pdf_manifest_extraction,
    documents.pdf_object_decoding,
    documents.later_page_audit,
    fields.extract_field_table,
    fields.listing_extract_reconciliation,
    page_tables.page_ruling_edges,
    page_tables.page_table_cells,
    page_tables.page_table_grids,
    page_tables.first_page_key_values,
    page_tables.extract_key_catalog,
    page_tables.multi_page_table_rows,
    page_text.page_text_lines,
    page_text.page_non_table_text,
    page_text.page_lost_text_audit,
    captures.capture_completeness,
    captures.capture_changes,
    captures.listing_header_translation,
    captures.scrape_coverage,
    database.database_table_round_trip,
    relevance.ranked_deed_search,
    scrape.listing_row_cells,
    scrape.listing_rejected_rows,
    scrape.listing_scrape_to_raw_table,
    scrape.raw_table_append,
    searches.listing_search_to_english_table,
    searches.saved_search_matches,
    searches.search_request_validation,
    prices.registration_rollup,
    prices.village_price_trend,
    prices.approx_price_quantiles,
    prices.repeat_sales,
    titles.ownership_periods,
    titles.sales_under_open_mortgage,
    titles.lender_mortgage_book,
    titles.deed_citation_chains,
    deed_type.deed_type_prediction,
    page_templates.page_template_clusters,
    party_match.party_match_model,
    sale_price.sale_price_model,
    source_language.source_language_model,
    word_alignment.glossary_learning,
    identities.party_identity_resolution,
    mentions.deed_parties,
    mentions.party_name_romanization,
    mentions.top_parties_by_village,
    mentions.approx_distinct_parties,
    networks.party_network_components,
    networks.party_flow_rank,
    spellings.party_spelling_clusters,
    spellings.approx_similar_party_names,
    messages.daily_quote_messages,
    deeds.deed_register,
    history.deed_upsert_from_pages,
    history.deed_change_history,
    quality.record_quality_profile,
    quality.deed_number_gaps,
    frequent_values.approx_frequent_values,
    memory.translation_with_memory,
    memory.translation_worklist,
    memory.translation_call_budget,
    service_log.translation_drift,
    service_log.translation_review_sample,
    tables.stored_table_translation,
    tables.table_with_translated_headers,
    slices.batched_table_translation,
    tables.retranslation_backfill,
    vocabulary.glossary_gaps,
    vocabulary.auto_source_translation,
    vocabulary.phrase_translation,
    downloads.stream_pdf_extraction,
    downloads.stream_download_outages,
    downloads.stream_link_download_lag,
    listings.listing_daily_refresh,
    listings.stream_deed_upsert,
    listings.stream_search_alerts,
    translation.stream_translation_usage,
)

JOBS = {job.__name__: job for job in _JOBS}


def run_job(spark: SparkSession, job_name: str, data_dir: str, out_dir: str) -> int:
    """Run a job, write its output to the `result` table in `out_dir` and return the row count."""
    job = JOBS[job_name]
    job_args = (
        (data_dir, out_dir) if "out_dir" in signature(job).parameters else (data_dir,)
    )
    with scratch_scope():
        return ParquetTable(f"{out_dir}/result").write(job(spark, *job_args))
