"""Jobs without reference SQL, checked against plain-Python versions of
their rules, exact round trips or stated error bounds."""

import hashlib
import hmac
import math
import os
import re

import duckdb
import pyarrow.parquet as pq
import pytest

from paylake.functions.patterns import CARD_IN_TEXT, EMAIL_IN_TEXT, PHONE_IN_TEXT, PII_PATTERNS
from paylake.plans import privacy, quality
from tests.conftest import data_root


def _table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_text_redaction_matches_python_regex(spark, dataset):
    root = os.path.join(data_root(), dataset)
    got = {r.doc_id: r for r in privacy.text_redaction(spark, root).collect()}
    for row in _table(root, "documents"):
        t = row["text"]
        if t is None:
            assert got[row["doc_id"]].redacted_text is None and got[row["doc_id"]].emails == 0
            continue
        t1, e = re.subn(EMAIL_IN_TEXT, "[EMAIL]", t)
        t2, c = re.subn(CARD_IN_TEXT, "[CARD]", t1)
        t3, p = re.subn(PHONE_IN_TEXT, "[PHONE]", t2)
        g = got[row["doc_id"]]
        assert (g.redacted_text, g.emails, g.cards, g.phones) == (t3, e, c, p), row["doc_id"]


def test_pii_masking_uses_keyed_hash_and_hides_raw_values(spark, sf001):
    secret = "made-up-test-key"  # made up for the test
    rows = {r.customer_id: r for r in privacy.pii_masking(spark, sf001, secret).collect()}

    def h(x):
        return hmac.new(secret.encode(), x.encode(), hashlib.sha256).hexdigest()

    for c in _table(sf001, "customer_master"):
        m = rows[c["customer_id"]]
        if c["account_number"] is not None:
            assert m.account_token == h(c["account_number"].strip())
        if c["email"] is not None:
            e = c["email"].strip()
            if "@" in e:
                local, dom = e.rsplit("@", 1)
                assert m.email_masked == h(local)[:16] + "@" + dom
            else:
                assert m.email_masked == h(e)[:16]
        digits = re.sub(r"[^0-9]", "", c["phone"] or "")
        assert m.phone_masked == (("XXXXXX" + digits[-4:]) if c["phone"] is not None and len(digits) >= 4 else None)
        pan = (c["pan_number"] or "").strip()
        if c["pan_number"] is not None and pan:
            assert len(m.pan_token) == len(pan)
            for a, b in zip(pan, m.pan_token):
                assert a.isalpha() == b.isalpha() and a.isdigit() == b.isdigit()
        assert m.name_pseudonym != c["full_name"]
        for raw in (c["email"], c["phone"], c["account_number"]):
            if raw and len(raw.strip()) > 4:
                assert raw.strip() not in (m.email_masked or "") + (m.account_token or "")


def test_pii_surface_matches_python_detection(spark, sf001):
    got = {(r.table_name, r.column_name): r for r in privacy.pii_surface(spark, sf001).collect()}
    want = {}
    for table in privacy.SURFACE_TABLES:
        data = _table(sf001, table)
        schema = pq.read_schema(os.path.join(sf001, f"{table}.parquet"))
        for f in schema:
            if str(f.type) != "string":
                continue
            vals = [r[f.name].strip() for r in data if r[f.name] is not None]
            for t, p in PII_PATTERNS:
                rate = sum(1 for v in vals if re.fullmatch(p, v, flags=re.ASCII)) / len(vals) if vals else 0
                if rate > 0.2:
                    want[(table, f.name)] = (t, rate)
                    break
    assert set(got) == set(want)
    for k, (t, rate) in want.items():
        assert got[k].pii_type == t and math.isclose(got[k].match_rate, rate)


def test_approx_daily_uniques_within_five_percent(spark, sf001):
    con = duckdb.connect()
    exact = dict(((d, (c, m)) for d, c, m in con.execute(f"""
        SELECT CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE), count(DISTINCT customer_id),
               count(DISTINCT merchant_id)
        FROM read_parquet('{sf001}/txn_landing.parquet')
        WHERE regexp_full_match(transaction_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
          AND try_strptime(transaction_date, '%Y-%m-%d') IS NOT NULL GROUP BY 1""").fetchall()))
    rows = quality.approx_daily_uniques(spark, sf001).collect()
    assert {r.txn_date for r in rows} == set(exact)
    ok = sum(1 for r in rows if abs(r.approx_customers - exact[r.txn_date][0]) <= 0.05 * exact[r.txn_date][0]
             and abs(r.approx_merchants - exact[r.txn_date][1]) <= 0.05 * exact[r.txn_date][1])
    assert ok >= 0.95 * len(rows)


def test_distribution_drift_against_python(spark, sf001):
    rows = {r.column_name: r for r in quality.distribution_drift(spark, sf001).collect()}
    from paylake.plans.defaults import SPLIT_TS

    data = _table(sf001, "txn_landing")
    ref = [r for r in data if r["landed_at"] < SPLIT_TS]
    cur = [r for r in data if r["landed_at"] >= SPLIT_TS]

    def nums(rs):
        out = []
        for r in rs:
            a = (r["amount"] or "").strip()
            if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", a):
                out.append(float(a))
        return sorted(out)

    a, b = nums(ref), nums(cur)
    import bisect

    ks = max(abs(bisect.bisect_right(a, v) / len(a) - bisect.bisect_right(b, v) / len(b)) for v in set(a) | set(b))
    assert math.isclose(rows["amount"].distance, ks, abs_tol=1e-12)
    for col in ("status", "payment_method"):
        from collections import Counter

        p, q = Counter(r[col] for r in ref if r[col] is not None), Counter(r[col] for r in cur if r[col] is not None)
        np_, nq = sum(p.values()), sum(q.values())
        js = 0.0
        for v in set(p) | set(q):
            pi, qi = p[v] / np_, q[v] / nq
            m = (pi + qi) / 2
            js += 0.5 * (pi * math.log2(pi / m) if pi else 0) + 0.5 * (qi * math.log2(qi / m) if qi else 0)
        assert math.isclose(rows[col].distance, math.sqrt(max(js, 0)), abs_tol=1e-9)
    drifted = sum(r.drifted for r in rows.values())
    assert all(r.dataset_drift == (drifted * 2 >= 3) for r in rows.values())


def test_profile_realism_identical_copy_scores_100(spark, sf001):
    from paylake.operators.quality import compare_profiles

    landing = spark.read.parquet(os.path.join(sf001, "txn_landing.parquet"))
    rows = compare_profiles(landing, landing).collect()
    assert {r.column_name for r in rows} == {"amount", "status", "payment_method", "merchant_id"}
    assert all(r.realism_score == 100.0 and r.distance == 0 for r in rows)
    shifted = compare_profiles(landing, landing.where("status = 'FAILED'")).collect()
    assert all(r.realism_score < 100.0 for r in shifted)
