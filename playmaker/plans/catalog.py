"""Every batch job of the library by name, with the expected-result SQL that states its result.

Streaming jobs appear here in their batch form (the same rows, read once as a batch).

Used by the command line (``python -m playmaker``) and by the tests.
"""

from __future__ import annotations

from playmaker.plans import bet_jobs, campaign, ingest_jobs, late_jobs, log_jobs, offer_jobs, replay, rule_jobs, table_jobs

JOBS = {
    # logs
    "bet_record_validation": log_jobs.bet_record_validation,
    "match_event_validation": log_jobs.match_event_validation,
    "redelivered_records": log_jobs.redelivered_records,
    "late_records": log_jobs.late_records,
    "match_event_resends": log_jobs.match_event_resends,
    "bet_stream_scan": log_jobs.bet_stream_scan_batch,
    "match_event_stream_scan": log_jobs.match_event_stream_scan_batch,
    "stream_ordered_merge": log_jobs.stream_ordered_merge_batch,
    # bets
    "bet_validity_intervals": bet_jobs.bet_validity_intervals,
    "open_bets_per_match": bet_jobs.open_bets_per_match,
    "open_bets_by_player": bet_jobs.open_bets_by_player,
    "open_exposure_per_match": bet_jobs.open_exposure_per_match,
    "open_bets_at_time": bet_jobs.open_bets_at_time,
    "bet_lifecycle": bet_jobs.bet_lifecycle,
    "orphan_closures": bet_jobs.orphan_closures,
    "multi_match_bets": bet_jobs.multi_match_bets,
    "bet_resend_changes": bet_jobs.bet_resend_changes,
    "settlement_latency": bet_jobs.settlement_latency,
    "approx_distinct_players_per_match": bet_jobs.approx_distinct_players_per_match,
    "approx_stake_quantiles_by_market": bet_jobs.approx_stake_quantiles_by_market,
    "approx_heavy_bettors": bet_jobs.approx_heavy_bettors,
    # rules
    "rule_cdc_scan": rule_jobs.rule_cdc_scan,
    "rule_capture_job": rule_jobs.rule_capture_job,
    "rule_capture_lag": rule_jobs.rule_capture_lag,
    "rule_versions": rule_jobs.rule_versions,
    "current_rules": rule_jobs.current_rules,
    "rules_as_of": rule_jobs.rules_as_of,
    "unruled_event_types": rule_jobs.unruled_event_types,
    "rule_effect_delay": rule_jobs.rule_effect_delay,
    "cdc_table_filter": rule_jobs.cdc_table_filter,
    "live_rule_edit_latency": rule_jobs.live_rule_edit_latency,
    # offers
    "open_bets_asof_join": offer_jobs.open_bets_asof_join,
    "event_fanout_counts": offer_jobs.event_fanout_counts,
    "hot_match_candidate_skew": offer_jobs.hot_match_candidate_skew,
    "idle_match_events": offer_jobs.idle_match_events,
    "approx_fanout_quantiles": offer_jobs.approx_fanout_quantiles,
    "candidate_decisions": offer_jobs.candidate_decisions,
    "offer_replay": replay.offer_replay,
    "offer_replay_skipped_counts": replay.offer_replay_skipped_counts,
    "late_data_offer_impact": late_jobs.late_data_offer_impact,
    "latest_offer_per_player": offer_jobs.latest_offer_per_player,
    "offer_first_seen": offer_jobs.offer_first_seen,
    "offer_dead_letters": offer_jobs.offer_dead_letters,
    "rejection_audit": offer_jobs.rejection_audit,
    "rejection_totals": offer_jobs.rejection_totals,
    "top_matches_by_candidates": offer_jobs.top_matches_by_candidates,
    "top_players_by_offers": offer_jobs.top_players_by_offers,
    "reward_liability_daily": offer_jobs.reward_liability_daily,
    "player_offer_summary": offer_jobs.player_offer_summary,
    "players_multi_offer_per_event": offer_jobs.players_multi_offer_per_event,
    "offers_per_match_type": offer_jobs.offers_per_match_type,
    "offers_by_rule_version": offer_jobs.offers_by_rule_version,
    "offers_on_closed_bets": offer_jobs.offers_on_closed_bets,
    "rule_backtest": offer_jobs.rule_backtest,
    "stake_threshold_for_budget": offer_jobs.stake_threshold_for_budget,
    # offers table
    "offer_table_refresh": table_jobs.offer_table_refresh,
    "offers_table_scan": table_jobs.offers_table_scan,
    "offers_table_history": table_jobs.offers_table_history,
    "offers_log_publish": table_jobs.offers_log_publish,
    "offer_table_diff": table_jobs.offer_table_diff,
    "sink_schema_guard": table_jobs.sink_schema_guard,
    # ingest
    "csv_bet_rows": ingest_jobs.csv_bet_rows,
    "csv_match_event_rows": ingest_jobs.csv_match_event_rows,
    "csv_rejected_lines": ingest_jobs.csv_rejected_lines,
    "feed_file_load": ingest_jobs.feed_file_load,
    "file_campaign_run": campaign.file_campaign_run,
    "record_decode_bets": ingest_jobs.record_decode_bets,
    "record_decode_match_events": ingest_jobs.record_decode_match_events,
    "corrupt_records": ingest_jobs.corrupt_records,
    "corrupt_record_counts": ingest_jobs.corrupt_record_counts,
    "topic_key_mismatch": ingest_jobs.topic_key_mismatch,
}

EXPECTED_SQL = {
    "bet_record_validation": log_jobs.BET_RECORD_VALIDATION_SQL,
    "match_event_validation": log_jobs.MATCH_EVENT_VALIDATION_SQL,
    "redelivered_records": log_jobs.REDELIVERED_RECORDS_SQL,
    "late_records": log_jobs.LATE_RECORDS_SQL,
    "match_event_resends": log_jobs.MATCH_EVENT_RESENDS_SQL,
    "bet_stream_scan": log_jobs.BET_STREAM_SCAN_SQL,
    "match_event_stream_scan": log_jobs.MATCH_EVENT_STREAM_SCAN_SQL,
    "stream_ordered_merge": log_jobs.STREAM_ORDERED_MERGE_SQL,
    "bet_validity_intervals": bet_jobs.BET_VALIDITY_INTERVALS_SQL,
    "open_bets_per_match": bet_jobs.OPEN_BETS_PER_MATCH_SQL,
    "open_bets_by_player": bet_jobs.OPEN_BETS_BY_PLAYER_SQL,
    "open_exposure_per_match": bet_jobs.OPEN_EXPOSURE_PER_MATCH_SQL,
    "open_bets_at_time": bet_jobs.OPEN_BETS_AT_TIME_SQL,
    "bet_lifecycle": bet_jobs.BET_LIFECYCLE_SQL,
    "orphan_closures": bet_jobs.ORPHAN_CLOSURES_SQL,
    "multi_match_bets": bet_jobs.MULTI_MATCH_BETS_SQL,
    "bet_resend_changes": bet_jobs.BET_RESEND_CHANGES_SQL,
    "settlement_latency": bet_jobs.SETTLEMENT_LATENCY_SQL,
    "rule_cdc_scan": rule_jobs.RULE_CDC_SCAN_SQL,
    "rule_capture_job": rule_jobs.RULE_CAPTURE_JOB_SQL,
    "rule_capture_lag": rule_jobs.RULE_CAPTURE_LAG_SQL,
    "rule_versions": rule_jobs.RULE_VERSIONS_SQL,
    "current_rules": rule_jobs.CURRENT_RULES_SQL,
    "rules_as_of": rule_jobs.RULES_AS_OF_SQL,
    "unruled_event_types": rule_jobs.UNRULED_EVENT_TYPES_SQL,
    "rule_effect_delay": rule_jobs.RULE_EFFECT_DELAY_SQL,
    "cdc_table_filter": rule_jobs.CDC_TABLE_FILTER_SQL,
    "live_rule_edit_latency": rule_jobs.LIVE_RULE_EDIT_LATENCY_SQL,
    "open_bets_asof_join": offer_jobs.OPEN_BETS_ASOF_JOIN_SQL,
    "event_fanout_counts": offer_jobs.EVENT_FANOUT_COUNTS_SQL,
    "idle_match_events": offer_jobs.IDLE_MATCH_EVENTS_SQL,
    "candidate_decisions": offer_jobs.CANDIDATE_DECISIONS_SQL,
    "offer_replay": offer_jobs.OFFER_REPLAY_SQL,
    "latest_offer_per_player": offer_jobs.LATEST_OFFER_PER_PLAYER_SQL,
    "offer_first_seen": offer_jobs.OFFER_FIRST_SEEN_SQL,
    "offer_dead_letters": offer_jobs.OFFER_DEAD_LETTERS_SQL,
    "rejection_audit": offer_jobs.REJECTION_AUDIT_SQL,
    "rejection_totals": offer_jobs.REJECTION_TOTALS_SQL,
    "top_matches_by_candidates": offer_jobs.TOP_MATCHES_BY_CANDIDATES_SQL,
    "top_players_by_offers": offer_jobs.TOP_PLAYERS_BY_OFFERS_SQL,
    "reward_liability_daily": offer_jobs.REWARD_LIABILITY_DAILY_SQL,
    "player_offer_summary": offer_jobs.PLAYER_OFFER_SUMMARY_SQL,
    "players_multi_offer_per_event": offer_jobs.PLAYERS_MULTI_OFFER_PER_EVENT_SQL,
    "offers_per_match_type": offer_jobs.OFFERS_PER_MATCH_TYPE_SQL,
    "offers_by_rule_version": offer_jobs.OFFERS_BY_RULE_VERSION_SQL,
    "offers_on_closed_bets": offer_jobs.OFFERS_ON_CLOSED_BETS_SQL,
    "rule_backtest": offer_jobs.RULE_BACKTEST_SQL,
    "stake_threshold_for_budget": offer_jobs.STAKE_THRESHOLD_FOR_BUDGET_SQL,
    "offer_table_refresh": table_jobs.OFFER_TABLE_REFRESH_SQL,
    "offers_table_scan": table_jobs.OFFERS_TABLE_SCAN_SQL,
    "offers_table_history": table_jobs.OFFERS_TABLE_HISTORY_SQL,
    "offer_table_diff": table_jobs.OFFER_TABLE_DIFF_SQL,
    "sink_schema_guard": table_jobs.SINK_SCHEMA_GUARD_SQL,
    "csv_bet_rows": ingest_jobs.CSV_BET_ROWS_SQL,
    "csv_match_event_rows": ingest_jobs.CSV_MATCH_EVENT_ROWS_SQL,
    "csv_rejected_lines": ingest_jobs.CSV_REJECTED_LINES_SQL,
    "record_decode_bets": ingest_jobs.RECORD_DECODE_BETS_SQL,
    "record_decode_match_events": ingest_jobs.RECORD_DECODE_MATCH_EVENTS_SQL,
    "corrupt_records": ingest_jobs.CORRUPT_RECORDS_SQL,
    "corrupt_record_counts": ingest_jobs.CORRUPT_RECORD_COUNTS_SQL,
    "topic_key_mismatch": ingest_jobs.TOPIC_KEY_MISMATCH_SQL,
}
