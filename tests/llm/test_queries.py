"""The corpus jobs on small tables that the test makes up: columns, digests and sums against plain Python."""

import hashlib
import zlib
from collections import defaultdict

import pytest
from brute_force import  words
from conftest import prose

from starloom.llm import queries


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs():
    shared = prose(500, 60)
    texts = {i: prose(i, 30 + i) for i in range(60)} | {60: shared, 61: prose(61, 20) + "\n" + shared, 62: "", 63: None, 64: shared, 65: "Ärger A.B@c.de"}
    return {i: (t, f"s{i % 4}" if i % 5 else None, "en" if i % 3 else None) for i, t in texts.items()}


@pytest.fixture(scope="module")
def folder(spark, docs):
    import uuid

    from starloom.session import checkpoint_root

    base = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex[:8]}"
    tables = {
        "documents": ([(i, *d, len(d[0] or "")) for i, d in docs.items()], "doc_id long, text string, source string, lang string, n_chars int"),
        "labels": ([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, docs[7][0])], "item_id long, text string"),
        "pages": ([(i, "http://a.example", f"<article><p>{prose(i % 9, 40)}</p></article>") for i in range(20)], "page_id long, url string, html string"),
        "embeddings": ([(i, [0.1 * (i % 7)] * 64) for i in range(50)], "vec_id long, embedding array<float>"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")
    return base


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_mix_takes_words_near_each_source_target(spark, folder, docs):
    found = by_id(queries.mix_sources(spark, folder))
    sizes = {i: len(words(t)) for i, (t, _, _) in docs.items()}
    assert {i: r["size"] for i, r in found.items()} == sizes
    order = ["s0", "s1", "s2", "s3", None]
    total = {s: sum(sizes[i] for i, d in docs.items() if d[1] == s) for s in order}
    left, target = dict(zip(order, (1, 2, 3, 1, 2))), {}
    while left:  # targets stop at three times their source's size, and the rest is shared again
        share = (sum(sizes.values()) - sum(target.values())) / sum(left.values())
        above = [s for s, w in left.items() if share * w > 3 * total[s]]
        target |= {s: 3.0 * total[s] for s in above} if above else {s: share * w for s, w in left.items()}
        left = {s: w for s, w in left.items() if above and s not in above}
    for s in order:
        own = [found[i] for i, d in docs.items() if d[1] == s]
        assert all(r.source_size == total[s] and r.target == pytest.approx(target[s]) for r in own)
        assert abs(sum(r.taken for r in own) - target[s]) <= 100 and all(r.taken <= 3 * r["size"] for r in own)


def test_shards_by_key(spark, folder, docs):
    found = by_id(queries.shard_corpus(spark, folder))
    slots = defaultdict(list)
    for i, r in found.items():
        body = (docs[i][0] or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(body) + 8, zlib.crc32(body), "key") and r.grown_shard in (r.shard, 24)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == [*range(len(s))] for s in slots.values()) and slots.keys() <= {*range(24)}


def test_tampered_documents_are_not_verified(spark, folder, docs):
    found = by_id(queries.prove_documents(spark, folder))
    for i, (text, source, lang) in docs.items():
        values = [str(i), source, lang, str(len(text or "")), text]
        assert found[i].leaf == sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))
        tampered = zlib.crc32(str(i).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in text or "")
        assert found[i].verified == (not tampered) == (found[i].folded_root == found[i].root)


def test_pages_vectors_and_the_rest(spark, folder, docs):
    pages = by_id(queries.archive_pages(spark, folder), "page_id")
    assert {i: r.refers_to for i, r in pages.items()} == {i: i % 9 if i >= 9 else None for i in range(20)}
    found = by_id(queries.cluster_embeddings(spark, folder), "vec_id").values()
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    assert all(r.cluster_inertia == sum(o.distance for o in found if o.cluster == r.cluster) for r in found)
    assert all(r.n_chars == len(r.text) > 100 for r in queries.extract_main_text(spark, folder).collect())
    assert by_id(queries.near_duplicates(spark, folder))[64].class_id == 60
    assert [(r.doc_id, r.item_id) for r in queries.find_contamination(spark, folder).collect()] == [(7, 1)]
    assert by_id(queries.identify_languages(spark, folder)).keys() == by_id(queries.scan_licenses(spark, folder)).keys() == docs.keys()
