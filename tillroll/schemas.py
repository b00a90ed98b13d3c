"""Input table schemas as Spark DDL strings."""

PRICE_TYPE = "decimal(18,4)"
AMOUNT_TYPE = "decimal(38,4)"

INVOICE_LINE_SCHEMA = (
    "invoice string, stock_code string, description string, quantity bigint, "
    f"invoice_ts timestamp_ntz, price {PRICE_TYPE}, customer_id bigint, country string"
)

FEED_LINE_SCHEMA = (
    f"line_id bigint, batch_no int, sent_ts timestamp_ntz, {INVOICE_LINE_SCHEMA}"
)

WORKBOOK_SCHEMA = "workbook_id bigint, file_name string, content binary"

MODEL_SCORE_SCHEMA = (
    "score_id bigint, customer_id bigint, model string, scored_ts timestamp_ntz, "
    "churn_score double, spend_score double"
)

CAMPAIGN_NOTE_SCHEMA = "campaign string, note string"

INPUT_SCHEMAS = {
    "raw_transactions": INVOICE_LINE_SCHEMA,
    "transaction_feed": FEED_LINE_SCHEMA,
    "workbooks": WORKBOOK_SCHEMA,
    "model_scores": MODEL_SCORE_SCHEMA,
    "campaign_notes": CAMPAIGN_NOTE_SCHEMA,
}
