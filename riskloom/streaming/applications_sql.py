"""DuckDB reference queries for the output of the application streams after all input is processed."""

from riskloom.plans.ingestion_sql import LATEST_MESSAGES
from riskloom.plans.inputs_sql import CLEANED_LOANS, clean_attributes_sql
from riskloom.plans.preparation_sql import PREPARED_FEATURES, prepare_features_sql
from riskloom.plans.scoring_sql import scorecard_scores_sql

DEDUPLICATED_MESSAGES = "(SELECT DISTINCT ON (message_id) * FROM application_feed)"

MESSAGE_FEATURES = f"""
SELECT message_id, application_id, sent_at, {", ".join(PREPARED_FEATURES)}
FROM {prepare_features_sql(CLEANED_LOANS, clean_attributes_sql(DEDUPLICATED_MESSAGES))}
"""

CURRENT_SCORES = f"""
SELECT application_id, message_id, sent_at, messages, margin, score, is_flagged
FROM {LATEST_MESSAGES}
JOIN ({scorecard_scores_sql(clean_attributes_sql(LATEST_MESSAGES))}) USING (application_id)
JOIN (SELECT application_id, count(*) AS messages FROM {DEDUPLICATED_MESSAGES} GROUP BY application_id) USING (application_id)
"""
