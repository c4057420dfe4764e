"""Map each job that has a SQL equivalent to its reference query."""

from keymood.plans import (
    counters,
    counters_sql,
    enrichment,
    enrichment_sql,
    ingest,
    ingest_sql,
    keywords,
    keywords_sql,
    predictions,
    predictions_sql,
    reports,
    reports_sql,
    serving,
    serving_sql,
    steps,
    steps_sql,
    text,
    text_sql,
)

SQL_BY_JOB = {
    ingest.ingest_comment_dump: ingest_sql.ORDERED_DUMP_MESSAGES,
    ingest.decode_comment_lines: ingest_sql.DECODED_LINES,
    ingest.stream_ingest_files: ingest_sql.DUMP_FILE_STATS,
    ingest.dump_field_profile: ingest_sql.DUMP_FIELD_PROFILE,
    ingest.comments_per_second: ingest_sql.COMMENTS_PER_SECOND,
    ingest.backfill_time_slices: ingest_sql.TIME_SLICES,
    ingest.late_arrivals: ingest_sql.LATE_ARRIVALS,
    steps.read_ndjson: ingest_sql.DUMP_COMMENTS,
    steps.decode_records: ingest_sql.DUMP_COMMENTS,
    text.clean_text: text_sql.CLEANED_TEXT,
    text.unescape_html: text_sql.UNESCAPED_TEXT,
    text.expand_contractions: text_sql.EXPANDED_TEXT,
    text.strip_urls_and_tags: text_sql.STRIPPED_TEXT,
    text.emoji_to_words: text_sql.DEMOJIZED_TEXT,
    text.remove_stopwords: text_sql.TEXT_WITHOUT_STOPWORDS,
    text.label_sentiment: text_sql.SENTIMENT_LABELS,
    text.extract_nouns: text_sql.NOUNS,
    text.extract_long_tokens: text_sql.LONG_TOKENS,
    text.sql_text_functions: text_sql.ANALYSED_TEXT,
    enrichment.enrich_comments: enrichment_sql.ENRICHED_COMMENTS,
    enrichment.enrichment_funnel: enrichment_sql.ENRICHMENT_FUNNEL,
    enrichment.stream_enrich: enrichment_sql.LATEST_ENRICHED_VERSIONS,
    enrichment.compact_processed_log: enrichment_sql.COMPACTED_LOG,
    enrichment.merge_enriched_comments: enrichment_sql.MERGED_COMMENTS,
    keywords.keyword_sentiment: keywords_sql.KEYWORD_SENTIMENT,
    keywords.keyword_mentions: keywords_sql.KEYWORD_MENTIONS,
    keywords.keyword_totals: keywords_sql.KEYWORD_TOTALS,
    keywords.canonical_keyword_totals: keywords_sql.CANONICAL_KEYWORD_TOTALS,
    keywords.running_keyword_sentiment: keywords_sql.RUNNING_KEYWORD_SENTIMENT,
    keywords.merge_keyword_totals: keywords_sql.DAILY_MERGED_TOTALS,
    serving.decode_snapshots: serving_sql.DECODED_SNAPSHOTS,
    serving.canonicalize_keywords: serving_sql.CANONICAL_FORMS,
    serving.latest_snapshots: serving_sql.SERVING_TABLE,
    serving.fresh_snapshots: serving_sql.FRESH_SNAPSHOTS,
    serving.lookup_keywords: serving_sql.LOOKUP_ANSWERS,
    serving.compare_keywords: serving_sql.KEYWORD_COMPARISONS,
    serving.lookup_trailing_window: serving_sql.TRAILING_WINDOW_ANSWERS,
    serving.lookup_hit_rates: serving_sql.LOOKUP_HIT_RATES,
    serving.keyword_spelling_collisions: serving_sql.SPELLING_COLLISIONS,
    serving.snapshot_counter_drops: serving_sql.COUNTER_DROPS,
    serving.stream_latest_snapshots: serving_sql.SERVING_TABLE_WITH_UPDATES,
    serving.serve_keyword_lookups: serving_sql.ANSWERS_AS_OF_REQUEST,
    reports.keyword_hourly_trend: reports_sql.HOURLY_TREND,
    reports.trending_keywords: reports_sql.TRENDING_KEYWORDS,
    reports.keyword_sentiment_shifts: reports_sql.SENTIMENT_SHIFTS,
    reports.best_and_worst_keywords: reports_sql.BEST_AND_WORST_KEYWORDS,
    reports.weighted_keyword_sentiment: reports_sql.WEIGHTED_SENTIMENT,
    reports.keyword_example_comments: reports_sql.EXAMPLE_COMMENTS,
    reports.lexicon_gaps: reports_sql.LEXICON_GAPS,
    reports.subreddit_top_keywords: reports_sql.COMMUNITY_TOP_KEYWORDS,
    reports.subreddit_sentiment_rollup: reports_sql.COMMUNITY_ROLLUP,
    reports.compare_keywords_by_subreddit: reports_sql.COMMUNITY_PREFERENCES,
    reports.related_keywords: reports_sql.RELATED_KEYWORDS,
    reports.keyword_topics: reports_sql.KEYWORD_TOPICS,
    counters.stream_keyword_totals: counters_sql.KEYWORD_COUNTERS,
    counters.stream_revised_keyword_totals: counters_sql.REVISED_TOTALS,
    counters.stream_sliding_keyword_sentiment: counters_sql.SLIDING_SENTIMENT,
    counters.stream_keyword_spells: counters_sql.KEYWORD_SESSIONS,
    counters.stream_keyword_changelog: counters_sql.KEYWORD_CHANGELOG,
    predictions.prediction_dashboard: predictions_sql.PREDICTION_DASHBOARD,
    predictions.prediction_summary: predictions_sql.PREDICTION_SUMMARY,
    predictions.log_loss: predictions_sql.DAILY_LOG_LOSS,
    predictions.prediction_calibration: predictions_sql.CALIBRATION,
    predictions.prediction_agreement: predictions_sql.AGREEMENT,
    predictions.stream_prediction_loss: predictions_sql.HOURLY_LIVE_LOSS,
    steps.recent_predictions: predictions_sql.RECENT_PREDICTIONS,
    steps.cast_event_time: steps_sql.EVENT_TIMES,
    steps.order_by_event_time: steps_sql.EVENT_POSITIONS,
    steps.publish_comments: steps_sql.KEYED_COMMENTS,
    steps.read_topic: steps_sql.PROCESSED_LOG,
    steps.upsert_processed: steps_sql.PROCESSED_TABLE,
    steps.publish_snapshots: steps_sql.FINAL_SNAPSHOTS,
    steps.drop_deleted: steps_sql.UNDELETED_COMMENTS,
    steps.training_rows: steps_sql.TRAINING_ROWS,
    steps.scorable_rows: steps_sql.SCORABLE_ROWS,
    steps.lowercase_text: steps_sql.LOWERCASED_TEXT,
    steps.strip_urls: steps_sql.TEXT_WITHOUT_URLS,
    steps.strip_tags: steps_sql.TEXT_WITHOUT_TAGS,
    steps.expand_shortcodes: steps_sql.TEXT_WITH_SHORTCODES_EXPANDED,
    steps.strip_punctuation: steps_sql.TEXT_WITHOUT_PUNCTUATION,
    steps.collapse_whitespace: steps_sql.COLLAPSED_TEXT,
    steps.join_keywords: steps_sql.REBUILT_KEYWORD_LISTS,
    steps.explode_keywords: steps_sql.LISTED_KEYWORDS,
    steps.classify_sentiment: steps_sql.SENTIMENT_CLASSES,
    steps.sentiment_ratio: steps_sql.SNAPSHOT_RATIOS,
}
