"""Every report by name, for the command line and for scheduling tools.

Each entry takes a SparkSession and the folder holding the input tables and
returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans import archive, keys, persons, streams, weather, words

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    "word_count": words.word_count_query,
    "word_tokens": words.word_tokens,
    "word_count_per_file": words.word_count_per_file,
    "word_top_k": words.word_top_k,
    "word_hot_report": words.word_hot_report,
    "word_line_index": words.word_line_index,
    "word_bigram_count": words.word_bigram_count,
    "corpus_file_stats": words.corpus_file_stats,
    "corpus_repeated_lines": words.corpus_repeated_lines,
    "corpus_file_keywords": words.corpus_file_keywords,
    "corpus_repeated_passages": words.corpus_repeated_passages,
    "word_bucket_route": words.word_bucket_route,
    "word_bucket_totals": words.word_bucket_totals,
    "word_bucket_balance": words.word_bucket_balance,
    "word_spelling_variants": words.word_spelling_variants,
    "word_count_routed": words.word_count_routed,
    "word_count_routed_strict": words.word_count_routed_strict,
    "word_count_ordered": words.word_count_ordered,
    "word_distinct_approx": words.word_distinct_approx,
    "word_heavy_hitters_approx": words.word_heavy_hitters_approx,
    "kv_text_sink": words.kv_text_sink,
    "hot_word_share": words.hot_word_share,
    "key_sum": keys.key_sum,
    "key_sum_int32_wrap": keys.key_sum_int32_wrap,
    "key_top_k": keys.key_top_k,
    "key_values_dedup": keys.key_values_dedup,
    "key_sum_dedup": keys.key_sum_dedup,
    "key_skew_report": keys.key_skew_report,
    "key_values_total_order": keys.key_values_total_order,
    "staff_parse": persons.staff_parse,
    "staff_quarantine": persons.staff_quarantine,
    "staff_quarantine_report": persons.staff_quarantine_report,
    "staff_quarantine_replay": persons.staff_quarantine_replay,
    "bad_line_policies": archive.bad_line_policies,
    "person_dedup": persons.person_dedup,
    "person_global_order": persons.person_global_order,
    "person_hash_sorted_files": persons.person_hash_sorted_files,
    "person_record_text": persons.person_record_text,
    "person_secondary_sort": persons.person_secondary_sort,
    "person_top_earners": persons.person_top_earners,
    "person_salary_rank_by_age": persons.person_salary_rank_by_age,
    "person_salary_stats_by_age": persons.person_salary_stats_by_age,
    "person_salary_median_approx": persons.person_salary_median_approx,
    "weather_decode": weather.weather_decode,
    "weather_quarantine": weather.weather_quarantine,
    "weather_quality_summary": weather.weather_quality_summary,
    "weather_clean": weather.weather_clean,
    "weather_total_sort": weather.weather_total_sort,
    "weather_clean_sort": weather.weather_clean_sort,
    "weather_dedup_lines": weather.weather_dedup_lines,
    "weather_late_arrivals": weather.weather_late_arrivals,
    "weather_split_points": weather.weather_split_points,
    "weather_sampled_splits": weather.weather_sampled_splits,
    "weather_balanced_splits": weather.weather_balanced_splits,
    "weather_range_buckets": weather.weather_range_buckets,
    "weather_range_balance": weather.weather_range_balance,
    "weather_quantiles_approx": weather.weather_quantiles_approx,
    "weather_station_count_approx": weather.weather_station_count_approx,
    "weather_station_daily_extremes": weather.weather_station_daily_extremes,
    "weather_by_year_layout": weather.weather_by_year_layout,
    "weather_max_by_year": weather.weather_max_by_year,
    "weather_station_year_stats": weather.weather_station_year_stats,
    "weather_station_skew": weather.weather_station_skew,
    "weather_temperature_histogram": weather.weather_temperature_histogram,
    "weather_top_hottest": weather.weather_top_hottest,
    "weather_station_coverage": weather.weather_station_coverage,
    "weather_station_gaps": weather.weather_station_gaps,
    "weather_monthly_means": weather.weather_monthly_means,
    "weather_temperature_index": weather.weather_temperature_index,
    "station_hot_split_plan": weather.station_hot_split_plan,
    "weather_anomalies": weather.weather_anomalies,
    "station_seasonal_fit": weather.station_seasonal_fit,
    "station_profile_clusters": weather.station_profile_clusters,
    "station_break_points": weather.station_break_points,
    "weather_archive_index": archive.weather_archive_index,
    "weather_archive_update": archive.weather_archive_update,
    "weather_station_time_order": archive.weather_station_time_order,
    "seqfile_roundtrip": weather.seqfile_roundtrip,
    "seqfile_text_export": weather.seqfile_text_export,
    "word_count_stream": streams.word_count_stream,
    "word_hot_stream": streams.word_hot_stream,
    "key_sum_stream": streams.key_sum_stream,
    "weather_clean_stream": streams.weather_clean_stream,
    "weather_dedup_stream": streams.weather_dedup_stream,
    "weather_daily_max_stream": streams.weather_daily_max_stream,
}
