"""Maps every query that can be expressed in SQL to its reference SQL."""

from tillstream.jobs.carts import queries as carts
from tillstream.jobs.carts import sql as carts_sql
from tillstream.jobs.pageviews import queries as pageviews
from tillstream.jobs.pageviews import sql as pageviews_sql
from tillstream.jobs.payments import queries as payments
from tillstream.jobs.payments import sql as payments_sql
from tillstream.jobs.sales import queries as sales
from tillstream.jobs.sales import sql as sales_sql
from tillstream.jobs.sessions import queries as sessions
from tillstream.jobs.sessions import sql as sessions_sql
from tillstream.jobs.text import queries as text
from tillstream.jobs.text import sql as text_sql
from tillstream.jobs.topics import queries as topics
from tillstream.jobs.topics import sql as topics_sql
from tillstream.jobs.users import queries as users
from tillstream.jobs.users import sql as users_sql

EXPECTED_SQL = {
    pageviews.page_view_cleaning_job: pageviews_sql.CLEANED_TOPIC,
    pageviews.page_view_cleaning_warm_start: pageviews_sql.CLEANED_TOPIC_AFTER_HISTORY,
    pageviews.page_view_cleaning_backfill: pageviews_sql.CLEANED_HISTORY,
    pageviews.strict_order_cleaning: pageviews_sql.STRICTLY_CLEANED_HISTORY,
    pageviews.bot_filter: pageviews_sql.VIEWS_WITHOUT_BOTS,
    pageviews.dedup_first_seen: pageviews_sql.DEDUPLICATED_VIEWS,
    pageviews.running_count: pageviews_sql.NUMBERED_DELIVERIES,
    pageviews.drop_out_of_order: pageviews_sql.VIEWS_IN_ORDER,
    pageviews.drop_out_of_order_stream: pageviews_sql.VIEWS_IN_ORDER,
    pageviews.event_time_sort: pageviews_sql.SORTED_BATCHES,
    pageviews.per_batch_sort_stream: pageviews_sql.SORTED_BATCHES,
    pageviews.expiring_dedup_stream: pageviews_sql.VIEWS_TEN_MINUTES_APART,
    pageviews.event_time_url_counts_stream: pageviews_sql.URL_COUNTS_BY_EVENT_TIME,
    pageviews.url_counter_merge: pageviews_sql.URL_COUNTERS,
    pageviews.avro_write: pageviews_sql.CLEANED_HISTORY_AS_AVRO,
    pageviews.page_view_reconciliation: pageviews_sql.DELIVERIES_BY_OUTCOME,
    pageviews.duplicate_id_conflicts: pageviews_sql.DUPLICATE_IDS,
    pageviews.out_of_order_view_audit: pageviews_sql.OUT_OF_ORDER_STATS_PER_USER,
    pageviews.bot_share_by_host: pageviews_sql.BOT_SHARE_BY_HOST,
    pageviews.top_urls_per_hour: pageviews_sql.TOP_URLS_PER_HOUR,
    pageviews.trending_urls: pageviews_sql.TRENDING_URLS,
    pageviews.high_rate_visitors: pageviews_sql.HIGH_RATE_VISITORS,
    pageviews.visitor_retention: pageviews_sql.VISITOR_RETENTION,
    pageviews.page_visits: pageviews_sql.PAGE_VISITS,
    pageviews.page_transitions: pageviews_sql.PAGE_TRANSITIONS,
    pageviews.purchase_attribution: pageviews_sql.ATTRIBUTED_PURCHASES,
    payments.payment_validation_job: payments_sql.VALIDATED_MESSAGES,
    payments.positive_amount: payments_sql.POSITIVE_PAYMENTS,
    payments.sender_blacklist: payments_sql.PAYMENTS_FROM_UNBLOCKED,
    payments.recipient_blacklist: payments_sql.PAYMENTS_TO_UNBLOCKED,
    payments.payment_projection: payments_sql.VALIDATED_PAYMENTS,
    payments.payment_screening_audit: payments_sql.SCREENED_PAYMENTS,
    payments.payments_blocked_later: payments_sql.PAYMENTS_BLOCKED_LATER,
    payments.payment_balances_stream: payments_sql.BALANCES,
    payments.payment_running_balance: payments_sql.ACCOUNT_STATEMENTS,
    payments.payment_velocity_alerts_stream: payments_sql.VELOCITY_ALERTS,
    payments.daily_replay_stream: payments_sql.DAILY_VOLUME,
    payments.repeated_payment_suspects: payments_sql.DUPLICATE_PAYMENTS,
    payments.payment_amount_outliers: payments_sql.AMOUNT_OUTLIERS,
    payments.payment_round_trips: payments_sql.PAYMENT_RINGS,
    payments.payment_groups: payments_sql.PAYMENT_GROUPS,
    payments.blocked_money_distance: payments_sql.DISTANCE_FROM_BLOCKED,
    sales.top_seller_job: sales_sql.PUBLISHED_TOP_SELLERS,
    sales.count_sum_by_key: sales_sql.ITEM_TOTALS,
    sales.sliding_window: sales_sql.WINDOW_TOTALS,
    sales.threshold_filter: sales_sql.TOP_SELLER_WINDOWS,
    sales.item_enrichment: sales_sql.SALES_WITH_DETAILS,
    sales.top_seller_spells: sales_sql.TOP_SELLER_STREAKS,
    sales.item_sales_totals: sales_sql.SALES_TOTALS,
    sales.top_items_per_day: sales_sql.TOP_ITEMS_PER_DAY,
    sales.items_bought_together: sales_sql.ITEMS_BOUGHT_TOGETHER,
    sales.address_join_job: sales_sql.ADDRESS_SALES_BATCH_JOIN,
    sales.stream_join: sales_sql.ADDRESS_SALES_BATCH_JOIN,
    sales.transaction_address_as_of: sales_sql.ADDRESSES_AT_SALE,
    sales.address_history_merge: sales_sql.ADDRESS_HISTORY,
    carts.abandoned_cart_job: carts_sql.PUBLISHED_NOTIFICATIONS,
    carts.expand_groups: carts_sql.NOTIFICATIONS,
    carts.all_match_groups: carts_sql.BATCHES_WITH_ONLY_ADDS,
    carts.abandoned_cart_outcomes: carts_sql.NOTIFICATION_OUTCOMES,
    carts.cart_timeout_reminders_stream: carts_sql.REMINDERS,
    carts.open_cart_sizes_stream: carts_sql.CART_SIZES,
    sessions.user_session_job: sessions_sql.TOPIC_SESSION_ELEMENTS,
    sessions.session_store_upsert_job: sessions_sql.STORE_AFTER_TOPIC,
    sessions.keyed_lookup: sessions_sql.EVENTS_WITH_STORED,
    sessions.sessionize: sessions_sql.SESSION_ELEMENTS,
    sessions.open_sessions: sessions_sql.OPEN_SESSION_ELEMENTS,
    sessions.keyed_upsert: sessions_sql.STORE_AFTER_HISTORY,
    sessions.user_session_backfill: sessions_sql.SESSION_METRICS,
    sessions.open_session_snapshots: sessions_sql.OPEN_SESSIONS_PER_DAY,
    sessions.session_common_endings: sessions_sql.COMMON_EXIT_PATHS,
    sessions.session_timeout_stream: sessions_sql.SESSIONS_WITH_TIMEOUT,
    sessions.latest_event_merge_stream: sessions_sql.LATEST_EVENTS,
    topics.json_decode: topics_sql.TYPED_MESSAGES,
    topics.topic_landing_stream: topics_sql.TYPED_MESSAGES,
    topics.rejected_message_quarantine: topics_sql.REJECTED_MESSAGES,
    topics.message_field_census: topics_sql.FIELD_PROFILE,
    topics.sensor_reading_split_stream: topics_sql.SENSOR_READINGS,
    topics.speeding_alert_job: topics_sql.SPEEDING_ALERTS,
    topics.fleet_mileage_report: topics_sql.FLEET_MILEAGE,
    topics.topic_monitor_job: topics_sql.GATEWAY_BATCH_REPORTS,
    topics.offset_ranges: topics_sql.BATCH_REPORTS,
    topics.batch_count: topics_sql.BATCH_COUNTS,
    topics.preview_sink: topics_sql.BATCH_PREVIEWS,
    topics.per_batch_sql_stream: topics_sql.GATEWAY_ACTIVITY_PER_KEY,
    topics.topic_resume_from_offsets: topics_sql.OFFSET_RANGES_PER_RUN,
    topics.offset_gap_audit: topics_sql.OFFSET_GAPS,
    topics.topic_partition_load: topics_sql.PARTITION_LOAD,
    topics.topic_rate_anomalies: topics_sql.RATE_ANOMALIES,
    topics.topic_silence_alerts_stream: topics_sql.IDLE_PERIODS,
    text.tokenize: text_sql.WORDS,
    text.word_count: text_sql.WORD_COUNTS_PER_SECOND,
    text.word_count_job: text_sql.WORD_COUNTS_PER_SECOND,
    text.windowed_word_count: text_sql.WORD_COUNTS_PER_WINDOW,
    text.windowed_word_count_job: text_sql.WORD_COUNTS_PER_WINDOW,
    text.word_totals_stream: text_sql.WORD_TOTALS,
    text.top_phrases_job: text_sql.TOP_PHRASES,
    users.user_activity_profile: users_sql.USER_PROFILES,
    users.conversion_funnel: users_sql.CONVERSION_FUNNEL,
}
