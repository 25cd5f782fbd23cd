"""Personal-data and text jobs. ``*_SQL`` constants state the same results
in DuckDB SQL where the dialects agree on the patterns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paylake.functions.patterns import PII_CLASSES, PII_PATTERNS
from paylake.operators import privacy, text
from paylake.sources.tables import read_table

SURFACE_TABLES = ("customer_master", "merchant_master", "partner_rows", "ledger_entries", "txn_landing")
# Questions a runbook reader asks; each becomes one query of the keyword search.
RUNBOOK_QUESTIONS = (
    "how do we replay missing transactions after a loader outage",
    "which merchants breached their settlement threshold this quarter",
    "steps to quarantine records with invalid amounts or currencies",
)
# A demonstration key for the masking job; deployments pass their own secret.
DEMO_MASKING_SECRET = "paylake-masking-demo-key"


def pii_detection(spark: SparkSession, root: str) -> DataFrame:
    """Match rate of every pattern in every customer column, and the winner."""
    return privacy.detect_pii(read_table(spark, root, "customer_master"))


def _rates_sql(table: str, columns: Sequence[str]) -> str:
    parts = []
    for c in columns:
        for i, (t, p) in enumerate(PII_PATTERNS):
            parts.append(
                f"SELECT '{c}' AS column_name, {i} AS ord, '{t}' AS pii_type, "
                f"CASE WHEN count(v) > 0 THEN count(*) FILTER (WHERE regexp_full_match(v, '{p}')) / count(v) ELSE 0.0 END AS match_rate "
                f"FROM (SELECT trim(CAST({c} AS VARCHAR)) AS v FROM {table} WHERE {c} IS NOT NULL)")
    return " UNION ALL ".join(parts)


_CUSTOMER_COLS = ("customer_id", "full_name", "email", "phone", "pan_number", "account_number", "last_login_ip",
                  "tier", "city", "kyc_status", "date_of_birth", "signup_date", "last_login_at", "is_active")

PII_DETECTION_SQL = f"""
WITH r AS ({_rates_sql('customer_master', _CUSTOMER_COLS)}),
f AS (SELECT column_name, min(ord) AS first FROM r WHERE match_rate > 0.2 GROUP BY column_name)
SELECT r.column_name, r.pii_type, r.match_rate, coalesce(r.ord = f.first, false) AS detected,
       CASE WHEN r.ord = f.first THEN CASE WHEN r.match_rate > 0.5 THEN 'high' ELSE 'medium' END END AS confidence
FROM r LEFT JOIN f USING (column_name)
"""


def sensitivity_classification(spark: SparkSession, root: str) -> DataFrame:
    """Category, tier and masking per detected customer column, and the dataset tier."""
    detected = privacy.detected_columns(read_table(spark, root, "customer_master"))
    return privacy.classify_sensitivity(detected)


_CLASSES = ", ".join(f"('{t}', '{c}', '{tier}', '{m}')" for t, (c, tier, m) in PII_CLASSES.items())
SENSITIVITY_CLASSIFICATION_SQL = f"""
WITH r AS ({_rates_sql('customer_master', _CUSTOMER_COLS)}),
f AS (SELECT column_name, arg_min(pii_type, ord) AS pii_type FROM r WHERE match_rate > 0.2 GROUP BY column_name),
k(pii_type, category, tier, masking) AS (VALUES {_CLASSES}),
t(tier, rnk) AS (VALUES ('Public', 0), ('Internal', 1), ('Confidential', 2), ('Restricted', 3)),
j AS (SELECT f.column_name, f.pii_type, k.category, k.tier, k.masking, t.rnk FROM f JOIN k USING (pii_type) JOIN t USING (tier))
SELECT column_name, pii_type, category, tier, masking,
       (SELECT tier FROM t WHERE rnk = (SELECT coalesce(max(rnk), 0) FROM j)) AS dataset_tier,
       (SELECT coalesce(max(rnk), 0) FROM j) = 3 AS load_restricted
FROM j
"""


def pii_surface(spark: SparkSession, root: str) -> DataFrame:
    """Personal-data columns across all text tables with type, tier and totals."""
    return privacy.pii_surface({t: read_table(spark, root, t) for t in SURFACE_TABLES})


def pii_masking(spark: SparkSession, root: str, secret: str = DEMO_MASKING_SECRET) -> DataFrame:
    """Customer personal data masked by plan with a keyed hash."""
    return privacy.mask_customers(read_table(spark, root, "customer_master"), secret)


def text_redaction(spark: SparkSession, root: str) -> DataFrame:
    """Documents with e-mails, card numbers and phone numbers replaced by tags."""
    return privacy.redact_text(read_table(spark, root, "documents"))


def keyword_search(spark: SparkSession, root: str, queries: Sequence[str] = RUNBOOK_QUESTIONS) -> DataFrame:
    """Documents scored against runbook questions by longer query words found."""
    return text.keyword_search(read_table(spark, root, "documents"), queries)


KEYWORD_SEARCH_SQL = f"""
WITH q(query_id, query) AS (VALUES {', '.join(f"({i + 1}, '{s}')" for i, s in enumerate(RUNBOOK_QUESTIONS))}),
w AS (SELECT query_id, unnest(string_split_regex(lower(query), '\\s+')) AS word FROM q),
w2 AS (SELECT * FROM w WHERE length(word) > 4)
SELECT CAST(w2.query_id AS INTEGER) AS query_id, d.doc_id, CAST(count(*) AS INTEGER) AS score, left(d.text, 300) AS snippet
FROM documents d JOIN w2 ON contains(lower(d.text), w2.word)
GROUP BY w2.query_id, d.doc_id, d.text
"""


def vector_search(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """For every embedding, the k most similar other embeddings by cosine."""
    return text.vector_search(read_table(spark, root, "embeddings"), k)


VECTOR_SEARCH_SQL = """
WITH v AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
           WHERE embedding IS NOT NULL AND len(embedding) > 0 AND list_position(embedding, NULL) IS NULL
             AND list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[])) > 0),
p AS (SELECT a.vec_id AS query_id, b.vec_id, list_cosine_similarity(a.e, b.e) AS similarity
      FROM v a JOIN v b ON a.vec_id <> b.vec_id AND len(a.e) = len(b.e)),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, vec_id ASC) AS rank FROM p)
SELECT query_id, CAST(rank AS INTEGER) AS rank, vec_id, similarity FROM r WHERE rank <= 3
"""


def model_enrichment(spark: SparkSession, root: str, model=None) -> DataFrame:
    """Runs a caller-supplied text model over the documents in Arrow batches,
    capturing per-row errors. Without a model, a built-in extractive
    summariser (leading sentence, word count) stands in."""
    return text.model_enrich(read_table(spark, root, "documents"), "text", model or text.lead_sentence_model)

