"""Corpus operators against plain Python versions, on small rows that the tests make up."""

import random
from collections import Counter, defaultdict

import pytest
from brute_force import kept_words, licence_phrases, lowest_of_groups, quality_counts, similar_pairs, words
from conftest import prose
from pyspark.sql import functions as F

from starloom.llm import decontamination, languages, licenses, main_text, mixing, near_duplicates, passages, quality, sharding


def changed(text: str, edits: int, seed: int) -> str:
    own, draw = text.split(), random.Random(seed)
    for i in draw.sample(range(len(own)), edits):
        own[i] = f"new{seed}x{i}"
    return " ".join(own)


# Near duplicates


@pytest.fixture(scope="module")
def copied(spark):
    """Groups of near copies with more and more edits, exact copies and texts of their own."""
    texts = {i: prose(100 + i, 150) for i in range(60)}
    for group in range(5):
        base = prose(group, 200)
        texts |= {1000 + 100 * group + i: changed(base, i // 3, 100 * group + i) for i in range(30)}
    texts |= {5000 + i: texts[3] for i in range(20)} | {6000: "a b c", 6001: "a b c", 6002: "a b", 6003: "", 6004: None}
    return texts


def test_near_duplicates_form_the_classes_of_all_links(spark, copied):
    found = near_duplicates.near_duplicates(spark.createDataFrame([*copied.items()], "doc_id long, text string")).collect()
    expected = lowest_of_groups(copied, similar_pairs(copied))
    assert {r.doc_id: r.class_id for r in found} == expected
    assert {r.n_copies for r in found if r.doc_id >= 5000 and r.doc_id < 5020} == {21}


def test_crowded_and_split_buckets_give_the_same_classes(spark, copied, monkeypatch):
    docs = spark.createDataFrame([*copied.items()], "doc_id long, text string")
    expected = lowest_of_groups(copied, similar_pairs(copied))
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 2)
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()} == expected
    monkeypatch.setattr(near_duplicates, "CROWDED_BUCKET", 8)
    split = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert sum(split[k] == c for k, c in expected.items()) >= 0.95 * len(expected)
    assert all(expected[k] == expected[c] for k, c in split.items())  # no class joins unlike texts


@pytest.fixture(scope="module")
def crowds():
    """Large groups of near copies, many of them close to the least similarity."""
    return {100 * group + i: changed(prose(group, 200), 1 + i % 6, 100 * group + i) for group in range(5) for i in range(90)}


def test_large_groups_keep_all_near_copies_in_their_class(spark, crowds):
    found = near_duplicates.near_duplicates(spark.createDataFrame([*crowds.items()], "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == lowest_of_groups(crowds, similar_pairs(crowds))


def test_split_and_dealt_buckets_lose_no_near_copies(spark, crowds, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWDED_BUCKET", 16)
    found = near_duplicates.near_duplicates(spark.createDataFrame([*crowds.items()], "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == lowest_of_groups(crowds, similar_pairs(crowds))


@pytest.mark.parametrize("part_texts", [1024, 20])
def test_links_to_all_similar_texts_count(spark, crowds, monkeypatch, part_texts):
    monkeypatch.setattr(near_duplicates, "PART_TEXTS", part_texts)
    texts = crowds | {9000 + i: changed(prose(9, 300), i, i) for i in range(3)} | {9003: prose(9, 300)}
    found = near_duplicates.near_duplicates(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()
    links = Counter(key for pair in similar_pairs({k: t for k, t in texts.items() if k != 9003}) for key in pair)
    assert {r.doc_id: r.n_links for r in found} == {k: links[9000 if k == 9003 else k] for k in texts}


def test_close_copies_add_work_in_proportion(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_TEXTS", 20)
    monkeypatch.setattr(near_duplicates, "CROWDED_BUCKET", 16)
    deal, dealt = near_duplicates._in_parts, []
    monkeypatch.setattr(near_duplicates, "_in_parts", lambda rows: dealt.append(deal(rows)) or dealt[-1])

    def compared(n: int) -> int:
        dealt.clear()
        texts = {i: changed(prose(1, 200), 3 + i % 4 if i < 100 and i % 12 == 9 else 1, i) for i in range(n)}
        found = near_duplicates.near_duplicates(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()
        pairs = similar_pairs(texts)
        links, classes = Counter(key for pair in pairs for key in pair), lowest_of_groups(texts, pairs)
        assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {i: (classes[i], links[i]) for i in texts}
        return sum(rows.count() for rows in dealt)

    assert compared(400) <= 2.5 * compared(200)


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = near_duplicates.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 1, 2, 3, 4, 5, 6, 8, 9]
    assert near_duplicates.near_duplicates(no_docs).count() == 0


# Repeated passages


def test_passages_of_earlier_documents_go(spark):
    shared, twice = prose(1, 70), prose(2, 49)
    texts = {
        1: prose(10, 30) + " " + shared, 2: shared + "\n" + prose(11, 80), 3: prose(12, 5) + "  " + shared + " " + shared + "\t", 4: twice, 5: twice,
        6: prose(13, 60) * 2, 7: " ".join(shared.split()[10:65]) + " tail", 8: "", 9: "same " * 130, 10: "same " * 51, 11: "größe " + shared.upper(),
    }
    docs = spark.createDataFrame([*texts.items(), (12, None)], "doc_id long, text string")
    expected = kept_words(texts | {12: None})
    assert {r.doc_id: (r.kept, r.n_words) for r in passages.without_repeats(docs).collect()} == expected
    short = {r.doc_id: r.kept for r in passages.without_repeats(docs, length=7).collect()}
    assert short == {k: v[0] for k, v in kept_words(texts | {12: None}, 7).items()}


def test_passages_common_to_many_texts_go(spark):
    shared = [prose(900 + i, 55) for i in range(4)]
    texts = {i: prose(i, 20) + " " + shared[0 if i % 3 else i % 4] + " " + prose(1000 + i, 20) for i in range(120)}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    assert {r.doc_id: (r.kept, r.n_words) for r in passages.without_repeats(docs).collect()} == kept_words(texts)


# Quality rules


def test_text_counts(odd_docs):
    texts = ["a a a a a a a a a a", "one two\none two\n \n#*$ <b> |\none two", prose(5, 9) + " " + prose(5, 9) + " x " + prose(5, 9), "é漢 ü" * 9]
    docs = odd_docs.select("doc_id", "text").union(odd_docs.sparkSession.createDataFrame([*enumerate(texts, 100)], "doc_id long, text string"))
    for r in quality.with_text_counts(docs).collect():
        assert {k: r[k] for k in quality_counts(r.text)} == quality_counts(r.text)


def test_learned_rules_reject_what_the_labels_reject(spark):
    good = [(i, prose(i, 60)) for i in range(200)]
    bad = [(1000 + i, " ".join(w + "###" for w in prose(1000 + i, 60).split())) for i in range(200)]
    docs = spark.createDataFrame([*good, *bad], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality")).where("doc_id % 2 = 0")
    rules = quality.learn_rules(docs, labels)
    judged = quality.judge(docs, labels).where("doc_id % 2 = 1").collect()
    assert rules and all(r.kept == (r.doc_id < 1000) for r in judged)


def test_quality_keeps_columns_and_bears_odd_tables(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(5, 1), (6, None), (None, 0)], "doc_id long, quality int")
    kept = quality.accepted(odd_docs, labels)
    assert kept.dtypes == odd_docs.dtypes
    assert {r["size"] for r in kept.collect() if r.doc_id == 5} == {"large"}
    assert quality.accepted(no_docs, labels.limit(0)).count() == 0


# Mixing


def test_flow_serves_narrow_sources_first():
    patterns = [(frozenset("a"), 100), (frozenset("ab"), 100), (frozenset("b"), 10)]
    assert mixing.route(patterns, {"a": 100, "b": 110}, 3) == [100, 100, 10]
    assert sum(mixing.route(patterns, {"a": 50, "b": 200}, 3)) == 250
    assert mixing.quotas({"a": 10, "b": 1000}, {"a": 1.0, "b": 1.0}, 1010, 3) == {"a": 30.0, "b": 980.0}


def test_mix_meets_its_targets(spark):
    rows = [(i, prose(i, 20 + i % 30), ["a", "b", "c", None][min(i % 7, 3)]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, sources = mixing.mix(docs, F.array("source"))
    first, again = taken.collect(), mixing.mix(docs.repartition(7), F.array("source"))[0].collect()
    assert {(r.doc_id, r.copies) for r in first} == {(r.doc_id, r.copies) for r in again}
    words_taken = Counter()
    for r in first:
        assert r["size"] == len(words(r.text)) and 0 <= r.copies <= 3
        words_taken[r.source] += r["size"] * r.copies
    for s in sources.collect():
        assert abs(words_taken[s.source] - s.target) <= 0.02 * s.target


def test_mixed_corpus_of_odd_rows(odd_docs, no_docs):
    mixed = mixing.mixed_corpus(odd_docs, F.array("source"))
    assert mixed.dtypes == odd_docs.dtypes
    assert {r["size"] for r in mixed.collect()} <= {"large", None} and {0, 1, 2}.isdisjoint(r.doc_id for r in mixed.collect())
    assert mixing.mixed_corpus(no_docs, F.array("source")).count() == 0


# Shards


@pytest.mark.parametrize("bucket_bytes", [48 << 20, 3000])
def test_shards_have_gapless_slots_and_grow_alone(spark, bucket_bytes):
    docs = spark.createDataFrame([(i, prose(i, i % 50)) for i in range(500)], "doc_id long, text string")
    one = sharding.shuffle_into_shards(docs, 5, bucket_bytes=bucket_bytes).collect()
    again = sharding.shuffle_into_shards(docs.repartition(6), 5, bucket_bytes=bucket_bytes).collect()
    assert sorted(one) == sorted(again)
    slots, order = defaultdict(list), defaultdict(dict)
    for r in one:
        slots[r.shard].append(r.slot)
        order[r.shard][r.slot] = r.doc_id
    assert all(sorted(s) == [*range(len(s))] for s in slots.values()) and len(slots) == 5
    assert all([*dict(sorted(o.items())).values()] != sorted(o.values()) for o in order.values())
    grown = {r.doc_id: r.shard for r in sharding.shuffle_into_shards(docs, 6, bucket_bytes=bucket_bytes).collect()}
    assert all(grown[r.doc_id] in (r.shard, 5) for r in one)


def test_shards_hold_odd_rows(odd_docs, no_docs, workdir):
    shuffled = sharding.shuffle_into_shards(odd_docs, 3)
    assert shuffled.count() == odd_docs.count() and shuffled.columns == [*odd_docs.columns, "shard", "slot"]
    sharding.write_shards(shuffled, workdir)
    assert odd_docs.sparkSession.read.parquet(workdir).count() == odd_docs.count()
    assert sharding.shuffle_into_shards(no_docs, 3).count() == 0


# Benchmark decontamination


def test_tiles_find_moved_passages(spark, odd_docs, no_docs):
    item = prose(21, 60)
    half = item.split()
    texts = [prose(2, 90) + " " + item + ", and", " ".join(half[30:]).upper() + "! " + prose(3, 20) + " " + " ".join(half[:30]), " ".join(half[:25]) + " " + prose(4, 40), " ".join(reversed(half)), None]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (10, "")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.contaminated(docs, items).collect()}
    assert {*found} == {0, 1} and (found[1].n_tiles, found[1].longest_tile, found[1].coverage, found[0].item_id) == (2, 30, 1.0, 7)
    assert [r.doc_id for r in decontamination.decontaminated(docs, items).orderBy("doc_id").collect()] == [2, 3, 4]
    assert decontamination.decontaminated(odd_docs, items).count() == odd_docs.count()
    assert decontamination.contaminated(no_docs, items).count() == 0 and decontamination.decontaminated(odd_docs, items.limit(0)).count() == odd_docs.count()


# Licences, languages, personal data, web pages: read text by text


def test_licences(spark, odd_docs):
    texts = ["All rights\nreserved. CC-BY! cc by", "x Released under the MIT license.", "ALL RIGHTS", "the gnu general public LICENSE, version 2", "licensed under the Apache License", licenses.NOTICES[4][1] + " " + prose(1, 9)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([*enumerate(texts, 100)], "doc_id long, text string"))
    found = {}
    for r in licenses.scan(docs).join(docs, "doc_id").collect():
        n, places, labels = licence_phrases(r.text, licenses.PHRASES)
        found[r.doc_id] = r.labels
        if r.doc_id != 6:  # a repeated row
            assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (n, len(places), places[0] if places else None, places[-1] if places else None, labels)
    assert [found[i] for i in range(100, 106)] == ["cc-by,reserved", "mit", "", "gpl", "", "mit"]


def test_every_place_of_a_notice_is_listed(spark):
    text = " ".join([licenses.NOTICES[4][1], prose(1, 9), licenses.NOTICES[4][1], licenses.NOTICES[4][1]])
    size = licence_phrases(licenses.NOTICES[4][1], {})[0]
    found = licenses.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found.spans == ",".join(f"mit:{a}:{a + size - 1}" for a in (0, size + 9, 2 * size + 9))


def test_languages_of_texts_not_learned_from(spark, odd_docs):
    letters = {"aa": "abcdefg", "bb": "efghijk", "cc": "αβγδε"}
    rows = [(i, " ".join("".join(random.Random(i * 99 + j).choices(letters[lang], k=4)) for j in range(30)), lang) for i, lang in enumerate([*letters] * 60)]
    docs = spark.createDataFrame([*rows, (900, "42 -- !", None), (901, None, "aa")], "doc_id long, text string, lang string")
    held = languages.held_out(F.col("doc_id"))
    found = languages.identify(docs, languages.profiles(docs.where(~held))).join(docs, "doc_id").where(held | (F.col("doc_id") >= 900)).collect()
    assert len(found) > 30 and all(r.lang_pred == (r.lang if r.doc_id < 900 else "und") and 0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in languages.identify(odd_docs, {}).collect()} == {"und"}


def test_main_text(spark):
    article = "<h1>A &amp; B</h1><p>First   part,\nwith <b>bold</b> text.</p><p>" + "More words follow, and more. " * 9 + "</p>"
    expected = "A & B First part, with bold text. " + ("More words follow, and more. " * 9).strip()
    page = f"<html><head><title>T</title><script>'<p>no</p>'</script></head><body><nav><a>Home</a></nav><div class='ad'>Buy it now.</div><article>{article}</article><div id=comments><p>Nice text, thanks.</p></div><footer>Imprint</footer></body></html>"
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p>cut <b"), (5, "u", "plain text")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extract(pages).collect()}
    assert found == {1: expected, 2: "", 3: "", 4: "cut", 5: "plain text"}


def test_scripts_with_comparisons_end_at_their_end_tag():
    page = "<body><script>if(a<b){f()}</script><p>First text.</p><SCRIPT>x='<p>'; a<b</SCRIPT ><p>Second text.</p><style>a<b"
    assert main_text.main_text(page) == "First text. Second text."


def test_short_parts_of_an_unmarked_article_stay():
    prose_ = "<p>" + "Long lines, with marks; and more of them. " * 10 + "</p>"
    parts = f"{prose_}<h2>Part</h2><ul><li>one</li><li>two</li></ul>{prose_}<table><tr><td>7</td><td>8</td></tr></table><blockquote>So it is</blockquote>"
    page = f"<body><div><a>Home</a></div><div><h1>Title</h1><div>{parts}</div></div><div>Imprint</div></body>"
    long = ("Long lines, with marks; and more of them. " * 10).strip()
    assert main_text.main_text(page) == f"Title {long} Part one two {long} 7 8 So it is"


def test_lists_of_links_in_an_article_go():
    links = "".join(f"<li><a href='/{i}'>Page {i}</a></li>" for i in range(4))
    page = f"<article><h1><a href='/'>Title</a></h1><p>Some text.</p><ul>{links}</ul><ul><li>one <a>link</a></li><li>two</li><li><a>three</a></li></ul></article>"
    assert main_text.main_text(page) == "Title Some text. one link two three"


@pytest.mark.parametrize("wrapper", ["<div>", "<div class='has-sidebar no-comments'>", "<div class='sidebar-left'>", "<div id=page-with-footer class='widget-area'>"])
@pytest.mark.parametrize("element", ["<article>", "<main>", "<main class='widget'>", "<article class='post category-social-media tag-notice'>", "<div class='category-ads post-related'>"])
def test_class_names_of_themes_keep_the_article(wrapper, element):
    text = "The town has a new bridge, and it is open."
    notice = "<div class='cookie-notice'>We use cookies, as all sites do it now.</div>"
    page = f"<body>{wrapper}{notice}{element}<h1>Bridge</h1><p>{text}</p><p>{text}</p></{element[1:].split(' ')[0].strip('>')}>"
    page += "<div id='comments'><article class='comment'><p>What a fine bridge, I went over it.</p></article></div></div></body>"
    assert main_text.main_text(page) == f"Bridge {text} {text}"


def test_lists_of_sources_stay_however_long():
    for n in (1, 2, 3, 9):
        links = "".join(f"<li><a href='/{i}'>Report {i}</a></li>" for i in range(n))
        named = "".join(f"<li><a href='/{i}'>A history of bridges, part {i}</a></li>" for i in range(n))
        page = f"<article><p>Some text.</p><ul>{named}</ul><h2>Sources</h2><ul>{links}</ul><p>See also:</p><ol>{links}</ol></article>"
        reports = " ".join(f"Report {i}" for i in range(n))
        assert main_text.main_text(page) == f"Some text. {' '.join(f'A history of bridges, part {i}' for i in range(n))} Sources {reports} See also: {reports}"


def test_adverts_inside_a_line_go():
    page = "<article><p>One <span class=advertisement>Buy <span>now</span> or <b>never</b></span>two <span class='comment'>three</span>.</p><p>Four <span class='ad'>five</p><p>Six, too.</p></article>"
    assert main_text.main_text(page) == "One two three. Four Six, too."


def test_odd_pages(spark, no_docs):
    rows = [(1, "<article><p>" + "Many words, and more. " * 200_000, 5, "own"), (None, "<p>One text, twice.", None, None), (None, "<p>One text, twice.", None, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, `n.chars` int, text string")
    found = main_text.extract(pages)
    assert found.columns == ["page_id", "n.chars", "text"]
    assert sorted(len(r.text) for r in found.collect()) == [16, 16, 200_000 * 22 - 1]
    assert main_text.extract(no_docs, "text").count() == 0


def test_short_items_are_found_as_whole_lines(spark):
    texts = ["Answer: see below\n What is LOVE?\nmore", "what is love and what not", "what is love", "So,\nwhat is\nlove", "Yes\n", "yes or no", None, "a b c d\nwhat is love\nwhat is love"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "What is love?"), (2, "yes"), (3, "..."), (4, "a b c d")], "item_id long, text string")
    found = decontamination.contaminated(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.longest_tile) for r in found) == [(0, 1, 3), (2, 1, 3), (4, 2, 1), (7, 1, 3), (7, 4, 4)]


def test_items_with_a_common_stem_cost_in_proportion():
    import time

    import pyarrow as pa

    stem = "which of the following statements about this is true "

    def seconds(n):
        seeds = decontamination._seeds([*range(n)], pa.array([stem + prose(i, 40) for i in range(n)]))
        texts = pa.array([stem + prose(9999 + i, 300) for i in range(20)] + [stem + prose(5, 40)])
        start = time.perf_counter()
        assert [m[:2] for m in decontamination._matches(texts, seeds, 0.5)] == [(20, 5)]
        return time.perf_counter() - start

    seconds(1000)
    assert min(seconds(4000) for _ in range(3)) < 8 * min(seconds(1000) for _ in range(3))


def test_vectors_of_many_different_runs_stay_small(monkeypatch):
    import tracemalloc

    draw = random.Random(2)
    text = "".join(chr(0x4E00 + draw.randrange(3000)) for _ in range(300_000))
    tracemalloc.start()
    whole = languages._vectors([text, None, "ab ab"])
    assert tracemalloc.get_traced_memory()[1] < 300 << 20
    tracemalloc.stop()
    monkeypatch.setattr(languages, "_RUNS", 1 << 20)
    few = ["".join(text[:2000]), "1 2", "ab ab"]
    assert (languages._vectors(few)[2] == whole[2]).all() and not whole[1].any()
    blocked = languages._vectors(few)
    monkeypatch.setattr(languages, "_RUNS", 7)
    assert (languages._vectors(few) == blocked).all()
