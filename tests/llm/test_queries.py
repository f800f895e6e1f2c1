"""The queries over whole tables against plain Python on the same rows."""

import hashlib
import re

from quarry.llm import queries


def _rows(spark, folder, table):
    return spark.read.parquet(f"{folder}/{table}.parquet")


def test_secrets(spark, odd_tables_dir):
    assign = re.compile(r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    kinds = [("assign", assign, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 20), ("hex", re.compile("[0-9a-f]+"), 24)]
    want = []
    for doc_id, text in _rows(spark, odd_tables_dir, "documents").select("doc_id", "text").collect():
        spans = [(m.start(), order, m.end()) for order, (_, pattern, least) in enumerate(kinds)
                 for m in pattern.finditer(text or "") if len(m[m.re.groups]) >= least]
        counts = [sum(order == k for _, order, _ in spans) for k in range(3)]
        joined = ",".join(f"{kinds[order][0]}:{a}:{b}" for a, order, b in sorted(spans))
        want.append((str(doc_id), *counts, hashlib.sha256(joined.encode()).hexdigest()))
    got = [(str(r.doc_id), r.n_assign, r.n_access, r.n_hex, r.base_sha256)
           for r in queries.document_secrets(spark, odd_tables_dir).collect()]
    assert sum(w[1] + w[2] + w[3] for w in want) and sorted(got) == sorted(want)


def test_contamination(spark, odd_tables_dir):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text):
        return word.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in _rows(spark, odd_tables_dir, "benchmark").select("item_id", "text").collect():
        found = words(text)
        for i in range(max(1, len(found) - 12) if found else 0):
            windows.setdefault(tuple(found[i:i + 13]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    want = []
    for doc_id, text in _rows(spark, odd_tables_dir, "documents").select("doc_id", "text").collect():
        found, hit, items = words(text), set(), set()
        for size in sizes:
            for i in range(len(found) - size + 1):
                if owners := windows.get(tuple(found[i:i + size])):
                    hit |= set(range(i, i + size))
                    items |= owners
        want.append((str(doc_id), len(found), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(),
                     bool(hit) and 20 * len(hit) >= len(found)))
    got = [(str(r.doc_id), *r[1:6]) for r in queries.document_contamination(spark, odd_tables_dir).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()]
    assert any(w[2] for w in want) and sorted(got) == sorted(want)


def test_repeats(spark, odd_tables_dir):
    docs = [(str(r.doc_id), (r.text or "").encode()) for r in
            _rows(spark, odd_tables_dir, "documents").select("doc_id", "text").collect()]
    starts = {}
    for _, raw in docs:
        for i in range(len(raw) - 199):
            key = hash(raw[i:i + 200])
            starts[key] = starts.get(key, 0) + 1
    want = []
    for doc_id, raw in docs:
        kept, spans, end = bytearray(), 0, -1
        covered = bytearray(len(raw))
        for i in range(len(raw) - 199):
            if starts[hash(raw[i:i + 200])] > 1:
                first = max(i, end)
                spans += i > end
                end = i + 200
                covered[first:end] = b"\1" * (end - first)
        kept = bytes(b for b, gone in zip(raw, covered) if not gone)
        want.append((doc_id, len(raw), sum(covered), spans, hashlib.sha256(kept).hexdigest()))
    got = [(str(r.doc_id), *r[1:5]) for r in queries.documents_without_repeats(spark, odd_tables_dir).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()]
    assert any(w[3] for w in want) and sorted(got) == sorted(want)


def test_text_licenses(spark, odd_tables_dir):
    identifier = re.compile(r"SPDX-License-Identifier: (MIT|Apache-2\.0|MPL-2\.0|BSD-[23]-Clause)\b")
    table = _rows(spark, odd_tables_dir, "licensed_texts").select("text_id", "body").collect()
    want = {(i, m.start(1), m.end(1), m[1]) for i, body in table for m in identifier.finditer(body or "")}
    got = {tuple(r) for r in queries.text_licenses(spark, odd_tables_dir).collect()}
    assert want and want <= got
    bodies = dict(table)
    assert all(re.match(r"(?i)gnu|[al]?gpl|apache|mit|bsd|mpl|mozilla|cc|creative", bodies[i][a:b]) for i, a, b, _ in got)
