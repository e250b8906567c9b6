"""Jobs without reference SQL checked against straightforward Python/pandas versions at sf0.01."""

import calendar
import datetime as dt
import os
import re
import unicodedata

import pandas as pd
import pytest

from dqengine.operators import learn as L
from dqengine.plans import cleaning, profiling, validation
from dqengine.plans.common import load_table

TOKENS = {"", "nan", "NaN", "NAN", "None", "none", "null", "NULL", "Null", "N/A", "n/a", "NA", "na", "<NA>"}


def norm(v):
    if v is None:
        return None
    t = v.strip(" \t\r\n").lstrip("'")
    return None if t in TOKENS else t


def money(text):
    s = re.sub("(?i)free|gratuit", "0", text)
    s = re.sub("(?i)USD|EUR|GBP|CAD|AUD|CHF|JPY|CNY|INR|BRL|MXN|[€$£¥₹₩₺₴]", "", s)
    s = "".join(ch for ch in s if not ch.isspace())
    s = s.replace(",", ".") if s.count(",") == 1 and "." not in s else s.replace(",", "")
    return float(s) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", s) else None


ABBR = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
FULL = [calendar.month_name[i].lower() for i in range(1, 13)]
FOREIGN = {"janvier": "january", "janv": "jan", "février": "february", "févr": "feb", "mars": "march", "avril": "april",
           "avr": "apr", "mai": "may", "juin": "june", "juillet": "july", "juil": "jul", "août": "aug", "aout": "aug",
           "septembre": "september", "sept": "sep", "octobre": "october", "novembre": "november", "décembre": "december",
           "déc": "dec", "ene": "jan", "abr": "apr", "ago": "aug", "dic": "dec"}


def month_of(word, kinds):
    w = unicodedata.normalize("NFC", word.lower())
    w = FOREIGN.get(w, w)
    if "abbr" in kinds and w in ABBR:
        return ABBR.index(w) + 1
    if "full" in kinds and w in FULL:
        return FULL.index(w) + 1
    return None


def real(y, m, d):
    try:
        return dt.date(y, m, d) if y >= 1 and m is not None else None
    except ValueError:
        return None


def parse_date_py(s):
    """Layouts tried in order; the first giving a real date wins."""
    tries = []
    m = re.fullmatch(r"(\d{4})([-/])(\d{1,2})\2(\d{1,2})", s)
    if m:
        tries.append((int(m[1]), int(m[3]), int(m[4])))
    m = re.fullmatch(r"(\d{1,2})([-/.])(\d{1,2})\2(\d{4})", s)
    if m:
        tries += [(int(m[4]), int(m[3]), int(m[1])), (int(m[4]), int(m[1]), int(m[3]))]
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{2})", s)
    if m:
        yy = int(m[3])
        tries.append((yy + (1900 if yy >= 69 else 2000), int(m[1]), int(m[2])))
    m = re.fullmatch(r"(\d{4})(\d{1,2})(\d{1,2})", s)
    if m:
        tries.append((int(m[1]), int(m[2]), int(m[3])))
    word = r"([^\W\d_]+)"
    m = re.fullmatch(rf"(\d{{1,2}})([-/]){word}\2(\d{{4}})", s)
    if m:
        tries.append((int(m[4]), month_of(m[3], ("abbr", "full")), int(m[1])))
    m = re.fullmatch(rf"{word}([-/])(\d{{1,2}})\2(\d{{4}})", s)
    if m:
        tries.append((int(m[4]), month_of(m[1], ("abbr",) if m[2] == "/" else ("abbr", "full")), int(m[3])))
    m = re.fullmatch(rf"{word}\s+(\d{{1,2}}),?\s+(\d{{4}})", s)
    if m:
        tries.append((int(m[3]), month_of(m[1], ("abbr", "full")), int(m[2])))
    m = re.fullmatch(rf"(\d{{1,2}})\s+{word}\s+(\d{{4}})", s)
    if m:
        tries.append((int(m[3]), month_of(m[2], ("abbr", "full")), int(m[1])))
    for y, mo, d in tries:
        got = real(y, mo, d)
        if got:
            return got
    return None


def test_parse_money_brute_force(spark, sf001):
    got = {r["raw"]: r["amount"] for r in cleaning.parse_money(spark, sf001).collect()}
    assert got and all(got[k] == money(k) for k in got), [k for k in got if got[k] != money(k)][:5]


def test_parse_dates_brute_force(spark, sf001):
    got = {r["raw"]: r["parsed"] for r in cleaning.parse_dates(spark, sf001).collect()}
    wrong = [(k, got[k], parse_date_py(unicodedata.normalize("NFC", k))) for k in got
             if got[k] != parse_date_py(unicodedata.normalize("NFC", k))]
    assert not wrong, wrong[:5]


def test_title_case_brute_force(spark, sf001):
    def titled(s):
        return re.sub(r"[^\W\d_]+", lambda m: m[0][0].upper() + m[0][1:].lower(), s)
    got = {r["raw"]: r["titled"] for r in cleaning.title_case_names(spark, sf001).collect()}
    assert all(v == titled(k) for k, v in got.items())


def _orders_pd(folder):
    return pd.read_parquet(os.path.join(folder, "shop_orders.parquet"))


def test_profile_basic_brute_force(spark, sf001):
    df = _orders_pd(sf001)
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].map(norm)
    got = {r["column_name"]: r for r in profiling.profile_basic(spark, sf001).collect()}
    for c in df.columns:
        s = df[c]
        assert got[c]["null_count"] == int(s.isna().sum())
        assert got[c]["distinct_count"] == int(s.dropna().nunique())
        if c in ("quantity", "unit_price", "total_amount"):
            assert got[c]["negative_count"] == int((s < 0).sum())
            assert got[c]["mean"] == pytest.approx(round(float(s.mean()), 4), abs=1e-4)


def test_category_model_holdout_accuracy(spark, sf001):
    from dqengine.operators import clean as K
    df = load_table(spark, sf001, "shop_orders")
    labels = K.fuzzy_dictionary(df, "category")
    labelled = df.where("category IS NOT NULL").join(labels, df.category == labels.raw).withColumn("label", labels.canonical)
    _, accuracy = L.train_category_model(labelled, "label", "order_id")
    assert accuracy >= 0.9


def test_storage_types_brute_force(spark, sf001):
    got = {(r["table_name"], r["column_name"]): (r["datatype"], r["non_numeric"])
           for r in profiling.infer_storage_types(spark, sf001).collect()}
    number = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
    integer = re.compile(r"[+-]?\d+")
    for table in ("shop_orders", "shop_customers"):
        df = pd.read_parquet(os.path.join(sf001, f"{table}.parquet"))
        for c in df.columns:
            if df[c].dtype != object:
                continue
            vals = [v for v in (norm(x) for x in df[c]) if v is not None]
            non_num = sum(1 for v in vals if not number.fullmatch(v))
            if not vals:
                kind = "string"
            elif all(integer.fullmatch(v) and -2 ** 63 <= int(v) < 2 ** 63 for v in vals):
                kind = "bigint"
            elif non_num == 0:
                kind = "double"
            else:
                kind = "string"
            assert got[(table, c)] == (kind, non_num), c


def test_date_column_detect_brute_force(spark, sf001):
    got = {(r["table_name"], r["column_name"]): r["is_date"] for r in profiling.date_column_detect(spark, sf001).collect()}
    digits = re.compile(r"\d{1,4}[/-]\d{1,2}[/-]\d{2,4}")
    month = re.compile(r"(?i)(?<![^\W_])(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)(?![^\W_])")
    number = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
    for table in ("shop_orders", "shop_customers"):
        df = pd.read_parquet(os.path.join(sf001, f"{table}.parquet"))
        for c in df.columns:
            if df[c].dtype != object:
                assert got[(table, c)] is False
                continue
            vals = [v for v in (norm(x) for x in df[c]) if v is not None]
            name = c.lower()
            by_name = any(name == k or name.startswith(k + "_") or name.endswith("_" + k) or f"_{k}_" in name
                          for k in ("date", "timestamp", "birthday"))
            if by_name:
                expect = any(digits.search(v) or month.search(v) for v in vals)
            elif not vals or sum(1 for v in vals if number.fullmatch(v)) > len(vals) / 2:
                expect = False
            else:
                expect = (sum(1 for v in vals if digits.search(v)) > 0.4 * len(vals)
                          or sum(1 for v in vals if month.search(v)) > 0.4 * len(vals))
            assert got[(table, c)] == expect, (table, c)


def test_value_mapping_brute_force(spark, sf001):
    orders = _orders_pd(sf001)
    maps = pd.read_parquet(os.path.join(sf001, "value_mappings.parquet"))
    valid = {}
    for _, m in maps.iterrows():
        c, raw, mv = m["column_name"], m["raw_value"].strip(), m["mapped_value"]
        if c == "order_date":
            ok = bool(re.fullmatch(r"\d{4}-\d{2}-\d{2}", mv)) and real(int(mv[:4]), int(mv[5:7]), int(mv[8:])) is not None
        elif c == "list_price":
            ok = bool(re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", mv))
        else:
            ok = len(mv) > 0
        if ok:
            key = (c, raw)
            valid[key] = min(valid.get(key, mv), mv)
    got = [tuple(r) for r in cleaning.apply_value_mapping(spark, sf001).collect()]
    expect = []
    for _, o in orders.iterrows():
        od, lp, cat, st = (norm(o[c]) for c in ("order_date", "list_price", "category", "status"))
        d = None if od is None else (dt.date.fromisoformat(valid[("order_date", od)]) if ("order_date", od) in valid
                                     else parse_date_py(unicodedata.normalize("NFC", od)))
        p = None if lp is None else (float(valid[("list_price", lp)]) if ("list_price", lp) in valid else money(lp))
        cat = None if cat is None else valid.get(("category", cat), cat)
        st = None if st is None else valid.get(("status", st), st)
        expect.append((o["order_id"], d, p, cat, st))
    key = lambda t: tuple("" if x is None else str(x) for x in t)
    assert sorted(((g[0], g[2], g[3], g[4], g[5]) for g in got), key=key) == sorted(expect, key=key)


def test_delivery_before_order_brute_force(spark, sf001):
    df = _orders_pd(sf001)
    expect = []
    for _, o in df.iterrows():
        a, b = norm(o["order_date"]), norm(o["delivery_date"])
        da = parse_date_py(unicodedata.normalize("NFC", a)) if a else None
        db = parse_date_py(unicodedata.normalize("NFC", b)) if b else None
        if da and db and db < da:
            expect.append((o["order_id"], (da - db).days))
    got = [(r["order_id"], r["days_early"]) for r in validation.delivery_before_order(spark, sf001).collect()]
    assert sorted(got) == sorted(expect)


def test_clean_text_columns_brute_force(spark, sf001):
    df = pd.read_parquet(os.path.join(sf001, "shop_customers.parquet"))

    def titled(s):
        return re.sub(r"[^\W\d_]+", lambda m: m[0][0].upper() + m[0][1:].lower(), s)
    expect = []
    for _, r in df.iterrows():
        v = {c: norm(r[c]) for c in df.columns}
        v["email"] = v["email"].lower() if v["email"] else None
        v["city"] = titled(v["city"]) if v["city"] else None
        v["customer_name"] = titled(v["customer_name"]) if v["customer_name"] else None
        expect.append(tuple(v[c] for c in df.columns))
    got = [tuple(r) for r in cleaning.clean_text_columns(spark, sf001).collect()]
    key = lambda t: tuple("" if x is None else str(x) for x in t)
    assert sorted(got, key=key) == sorted(expect, key=key)


def lenient_number(s):
    t = re.sub(r"[^0-9,.\-]", "", s)
    t = t.replace(",", "") if ("," in t and "." in t) else t.replace(",", ".")
    return re.fullmatch(r"-?(\d+\.?\d*|\.\d+)", t) is not None


def lenient_datetime(s):
    m = re.fullmatch(r"(\d{4}|\d{1,2})([-/])(\d{1,2})\2(\d{4}|\d{1,2})(?:([ T])(\d{1,2}):(\d{1,2}):(\d{1,2}))?"
                     r"(Z|[+-]\d{2}:?\d{2})?", s)
    if not m:
        return False
    a, sep, b, c, tsep, hh, mi, ss, tz = m.groups()
    if tz and not tsep:
        return False
    if tsep == "T" and not (len(a) == 4 and sep == "-"):
        return False
    if tsep and not (int(hh) <= 23 and int(mi) <= 59 and int(ss) <= 59):
        return False
    if tz and tz != "Z" and int(re.sub(r"\D", "", tz)) > 2359:
        return False
    if len(a) == 4 and len(c) <= 2:
        return real(int(a), int(b), int(c)) is not None
    if len(a) <= 2 and len(c) == 4:
        if real(int(c), int(b), int(a)):
            return True
        return not tsep and real(int(c), int(a), int(b)) is not None
    return False


def test_semantic_types_brute_force(spark, sf001):
    df = _orders_pd(sf001)
    got = {r["column_name"]: r for r in profiling.semantic_types(spark, sf001).collect()}
    for c in df.columns:
        s = df[c]
        if str(s.dtype).startswith("datetime"):
            vals = [v.tz_convert("UTC").strftime("%Y-%m-%d %H:%M:%S") for v in s.dropna()]
        elif s.dtype == object:
            vals = [v for v in (norm(x) for x in s) if v is not None]
        else:
            vals = [str(x) for x in s.dropna()]
        n = len(vals)
        date_pct = 100.0 * sum(lenient_datetime(v) for v in vals) / n if n else 0.0
        num_pct = 100.0 * sum(lenient_number(v) for v in vals) / n if n else 0.0
        distinct, longest = len(set(vals)), max((len(v) for v in vals), default=0)
        kind = ("date" if n and date_pct >= 75 else "numeric" if num_pct >= 85 else
                "categorical" if distinct <= 30 and longest <= 60 else "text")
        r = got[c]
        assert r["semantic_type"] == kind, c
        assert abs(r["date_pct"] - date_pct) < 1e-9 and abs(r["number_pct"] - num_pct) < 1e-9, c
        if s.dtype == object or str(s.dtype).startswith("datetime"):
            assert r["distinct_count"] == distinct, c
