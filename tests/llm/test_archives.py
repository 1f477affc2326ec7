"""Manifest, archives and clusters against plain Python versions, on small rows that the tests make up."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import zstandard
from conftest import prose
from pyspark.sql import functions as F

from starloom.llm import clusters, manifest, warc

# Manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The top of a tree, and for each leaf the nodes beside its way there."""
    beside, at = [[] for _ in nodes], [*range(len(nodes))]
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place // 8 * 8
            beside[i].append((nodes[first:place], nodes[place + 1 : first + 8]))
            at[i] = place // 8
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], beside


def plain_proofs(rows):
    """Subroot, root, proof and folded root of each (group, key), from ``rows`` of group, key, leaf and digest seen."""
    trees = defaultdict(list)
    for group, key, leaf, seen in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0)):
        trees[group].append((key, leaf, seen))
    tops = {g: plain_tree([leaf for _, leaf, _ in t]) for g, t in trees.items()}
    root, upper = plain_tree([top for top, _ in tops.values()])
    found = {}
    for (group, tree), above in zip(trees.items(), upper):
        top, ways = tops[group]
        for (key, _, seen), way in zip(tree, ways):
            for left, right in way + above:
                seen = sha("".join([*left, seen, *right]))
            found[group, key] = (top, root, sha("".join(n for left, right in way + above for n in left + right)), seen)
    return found


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 9, None: 1, "b": 64, "é": 8}, {"a": 5000, "b": 65, **{f"g{i}": 2 for i in range(9)}}])
def test_proofs_are_those_of_a_plain_tree(spark, sizes):
    draw = random.Random(1)
    rows = [(g, key, sha(f"{g}{key}"), sha(f"{g}{key}") if draw.random() < 0.7 else sha("changed")) for g, n in sizes.items() for key in draw.sample([*range(-(1 << 40), 1 << 40, 1 << 28), *range(70_000)], n)]
    table = spark.createDataFrame(rows, "lang string, doc_id long, leaf string, seen string").repartition(5)
    found = {(r.lang, r.doc_id): r for r in manifest.prove(table, F.col("leaf"), F.col("seen")).collect()}
    expected = plain_proofs(rows)
    assert found.keys() == expected.keys()
    for group, key, leaf, seen in rows:
        r = found[group, key]
        assert (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root) == (leaf, *expected[group, key])
        assert r.verified == (leaf == seen)


def test_places_need_no_sum_over_all_stretches(spark, monkeypatch):
    monkeypatch.setattr(manifest, "_FEW", 3)
    keys = [random.Random(i).randrange(-(1 << 62), 1 << 62) for i in range(300)] + [*range(100)]
    table = spark.createDataFrame([(str(k % 2), k) for k in keys], "tree string, key long")
    for tree in "01":
        placed = manifest._placed(table).where(F.col("tree") == tree).orderBy("at").collect()
        assert [r.key for r in placed] == sorted(k for k in keys if str(k % 2) == tree) and [r["at"] for r in placed] == [*range(len(placed))]
        assert {r["size"] for r in placed} == {len(placed)}


def test_bitmaps_of_few_and_many_keys():
    for n in (0, 1, 4095, 4096, 65_536):
        low = np.array(random.Random(n).sample(range(1 << 16), n), np.int64)
        words = manifest.merged([manifest.to_bitmap(low[::2]), manifest.to_bitmap(low[1::2])])
        assert (manifest.ranks(words, np.sort(low)) == np.arange(n)).all()
        assert len(manifest.to_bitmap(low)) == min(2 * n, 8192)


def test_manifest_of_odd_rows(odd_docs, no_docs):
    leaf = manifest.digest(F.col("doc_id"), F.col("text"))
    proven = manifest.prove(odd_docs, leaf, leaf, group="source").collect()
    assert len(proven) == odd_docs.select("doc_id", "source").distinct().count() and all(r.verified for r in proven)
    twice = odd_docs.union(odd_docs.withColumn("text", F.lit("other")))
    assert {r.doc_id for r in manifest.prove(twice, leaf, leaf, group="source").collect() if r.verified} == set()
    assert manifest.prove(no_docs, leaf, leaf, group="source").count() == 0
    assert odd_docs.where("doc_id = 0").select(leaf).first()[0] == sha("1:0-")


# Archives


def test_pages_come_back_from_their_archives(spark, workdir):
    html = {i: f"<html><head><title>{i}</title></head><body class='page'>{prose(i, 5 + i % 40)}</body></html>\r\n" for i in range(-2, 400)}
    html |= {500: html[7], 501: html[7], 502: "ü" * 49, 503: "ü" * 49, 504: "ü" * 50, 505: "ü" * 50, 506: None, 507: "", 508: prose(1, 300_000), (1 << 63) - 1: html[7], -(1 << 63): html[9], None: html[9]}
    pages = spark.createDataFrame([(k, f"http://site.example/{k} a\n" if k else None, h) for k, h in html.items()], "page_id long, url string, html string")
    archives = warc.write(pages.withColumn("records", F.lit("own")).repartition(3), workdir, archive_bytes=10_000, sample_bytes=20_000)
    found = warc.read(archives, workdir).collect()
    assert archives.count() > 3 and archives.agg(F.sum("records")).first()[0] == len(html) + archives.count()
    first = {}
    for k in sorted(k for k in html if k is not None):
        first.setdefault(html[k], k)
    assert len(found) == len(html)
    for r in found:
        page = (html[r.page_id] or "").encode()
        refers_to = first[html[r.page_id]] if len(page) >= 100 and first[html[r.page_id]] != r.page_id else None
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(page), hashlib.sha256(page).hexdigest(), refers_to)
        assert (r.record_type, r.payload) == (("response", page) if refers_to is None else ("revisit", None))


def test_archives_begin_with_their_dictionary(spark, workdir):
    texts = [f"<html><body><div class='navigation-of-the-site'>{prose(i, 20)}</div></body></html>" for i in range(900)]
    pages = spark.createDataFrame([(i, "u", t) for i, t in enumerate(texts)], "page_id long, url string, html string").coalesce(1)
    (archive,) = warc.write(pages, workdir).collect()
    data = spark.read.format("binaryFile").load(f"{workdir}/{archive.path}").first().content
    size = int.from_bytes(data[4:8], "little")
    known = zstandard.ZstdCompressionDict(data[8 : 8 + size])
    assert data[:4] == bytes.fromhex("5d2a4d18") and known.dict_id()
    one = zstandard.ZstdDecompressor(dict_data=known).decompress(data[8 + size :])  # the first frame alone
    assert one.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo") and len(data) == archive.bytes
    alone = sum(len(zstandard.compress(warc.page_record(i, "u", t.encode(), None, "2020-01-01T00:00:00Z"))) for i, t in enumerate(texts))
    assert len(data) < 0.75 * alone


def test_archives_of_no_pages(spark, workdir):
    archives = warc.write(spark.createDataFrame([], "page_id long, url string, html string"), workdir)
    assert archives.count() == 0 and warc.read(archives, workdir).count() == 0


# Clusters


def plain_clusters(vectors, k, rounds):
    """Clusters, squared distances and centroids, with whole numbers of any size."""
    whole = {i: [int(np.floor(1024 * float(np.float32(x)))) for x in v] for i, v in vectors.items()}
    centroids = [whole[i] for i in sorted(whole, key=lambda i: sha(f"3:{i}"))[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = defaultdict(list)
        for v in whole.values():
            members[nearest(v)[1]].append(v)
        centroids = [[sum(c) // len(members[n]) for c in zip(*members[n])] if n in members else old for n, old in enumerate(centroids)]
    return {i: nearest(v)[::-1] for i, v in whole.items()}, centroids


@pytest.mark.parametrize("spread", [0.2, 900.0])
def test_clusters_are_exact(spark, spread):
    draw = np.random.default_rng(5)
    vectors = {i: (draw.normal(i % 5, 1, 64) * spread).astype(np.float32).tolist() for i in range(300)}
    vectors |= {1000 + i: vectors[3] for i in range(40)}
    rows = [*vectors.items(), (2000, None), (2001, [1.0] * 63), (2002, [1.0] * 63 + [None]), (2003, [float("nan")] * 64), (2004, [float("-inf")] * 64), (2005, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("cluster", F.lit("own")).repartition(4)
    assigned, centroids = clusters.cluster(table, k=6, rounds=4)
    expected, last = plain_clusters(vectors, 6, 4)
    assert {r.vec_id: (r.cluster, r.distance) for r in assigned.collect()} == expected
    assert [*centroids.values()] == last


def test_clusters_of_few_and_odd_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert clusters.cluster(spark.createDataFrame([], schema))[0].count() == 0
    rows = [(1, [0.5] * 64), (1, [0.5] * 64), (None, [-3e38] * 64)]
    found = clusters.cluster(spark.createDataFrame(rows, schema))[0].collect()
    assert sorted((r.vec_id or 0, r.distance) for r in found) == [(0, 0), (1, 0), (1, 0)]


def test_products_of_planes():
    draw = np.random.default_rng(2)
    a, b = draw.integers(-(1 << 27), 1 << 27, (9, 64)), draw.integers(-5, 6, (3, 64))
    assert (clusters.products(clusters.pack(a, 29), clusters.pack(b, 29)) == a @ b.T).all()
