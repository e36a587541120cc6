"""The text operators against brute force, libraries and exact round trips, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import io
import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from fareline.llm import bpe, fingerprints, html_text, near_dedup, nearest, packing, quality, repeats, token_counts, warc
from fareline.llm.word_ids import Memory, Words, before_words, ragged, tokenizer, tokenizer_file

RANDOM = random.Random(4)
VOCABULARY = ["".join(RANDOM.choices("abcdeéñ", k=RANDOM.randint(2, 8))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choices(VOCABULARY, k=n))


PASSAGE = prose(90)
BASE = prose(120)
TEXTS = [
    None, "", " ", "one", "A  b\n\n c ", "<|endoftext|> x <s> ▁ ▁▁y", BASE, BASE, BASE.replace(" ", " new ", 1), BASE.upper().replace("É", "é").replace("Ñ", "ñ"),
    prose(60) + PASSAGE + prose(50), prose(30) + PASSAGE, "ab " * 400, "x" * 3000, prose(4000), "\x1c \x85 　 é  b",
]


@pytest.fixture(scope="module")
def documents(spark):
    """The texts with ids, a repeated row, a row without id, and columns named like the operators' own."""
    rows = [(i, text, "k", i) for i, text in enumerate(TEXTS)]
    rows += [rows[6], (None, BASE, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, mark long").repartition(3)


def empty(documents):
    return documents.where("doc_id < -1")


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_token_counts_match_the_library(documents):
    from sentencepiece import SentencePieceProcessor

    model = tokenizer_file("piece_bpe_32k.model")
    found, library = by_id(token_counts.token_counts(documents, model)), SentencePieceProcessor(model_file=model)
    for i, text in enumerate(TEXTS):
        assert found[i].n_tokens == len(library.encode(text or "")), text
        assert found[i].n_bytes == len((text or "").encode())
    assert token_counts.token_counts(empty(documents), model).count() == 0


def test_bpe_ids_match_the_library_and_decode_to_the_text(documents):
    model = tokenizer_file("byte_bpe_50k.json")
    library = tokenizer(open(model, encoding="utf-8").read())
    found = by_id(bpe.decode(bpe.encode(documents, model, frequent=50), model))
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(found[i].ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert found[i].text == (text or "")
    assert {(r.doc_id, r.ids, r.text) for r in bpe.encode_and_decode(documents, model, frequent=50).collect()} == {
        (r.doc_id, r.ids, r.text) for r in bpe.decode(bpe.encode(documents, model, frequent=50), model).collect()
    }
    assert bpe.encode(empty(documents), model).count() == 0


def test_packing_places_every_id_once_in_few_sequences(documents):
    model = tokenizer_file("byte_bpe_50k.json")
    library = tokenizer(open(model, encoding="utf-8").read())
    rows = packing.pack(documents, model).toPandas()
    for _, sequence in rows.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all() and sequence["length"].sum() <= 1024
    for i, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        for piece in rows[rows["doc_id"] == i].itertuples():
            assert zlib.crc32(ids[piece.start : piece.start + piece.length].tobytes()) == piece.ids_crc32
    assert rows["sequence_id"].nunique() <= rows["length"].sum() / 1024 * 1.1 + 1
    assert packing.pack(empty(documents), model).count() == 0


def test_near_duplicates_match_all_pairs(spark, documents):
    def shingles(text):
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    copies = [" ".join(w if i != k else "changed" for i, w in enumerate(BASE.split())) for k in range(0, 120, 7)]
    more = documents.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(copies, 100)), "doc_id long, text string"))
    texts = dict(enumerate(TEXTS)) | dict(enumerate(copies, 100))
    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = by_id(near_dedup.near_duplicates(more, similar=85))
    assert {i: found[i].component_id for i in texts} == group
    assert {i: found[i].n_shingles for i in texts} == {i: len(s) for i, s in sets.items()}
    assert found[None].component_id is None and found[None].kept
    assert near_dedup.near_duplicates(empty(documents)).count() == 0


def test_near_duplicates_among_letters_that_are_almost_as_alike(spark):
    """Form letters (made up for the test) share every bucket, but only those that share three names are alike enough."""
    form = prose(600).split()

    def letter(i: int) -> str:
        words = list(form)
        for k in range(12):
            words[50 * k + 20] = f"name{i // 2 if k < 3 else i}x{k}"
        return " ".join(words)

    found = by_id(near_dedup.near_duplicates(spark.createDataFrame([(i, letter(i)) for i in range(80)], "doc_id long, text string"), similar=85))
    assert {i: r.component_id for i, r in found.items()} == {i: i - i % 2 for i in range(80)}


@pytest.mark.parametrize("similar", [80, 85])
def test_candidates_hold_every_similar_pair_of_different_components(spark, similar):
    """Sets made up around a few forms: some pairs are similar, many almost, and sizes differ."""
    draw = random.Random(similar)
    forms = [draw.sample(range(5000), 60) for _ in range(3)]
    sets = []
    for i in range(240):
        form = draw.choice(forms)
        sets.append({*draw.sample(form, draw.randint(48, 60)), *(draw.randrange(5000, 5040) for _ in range(draw.randint(0, 9)))})
    component = [min(i, i % 40) if i % 3 else i for i in range(240)]
    members = spark.createDataFrame(list(enumerate(component)), "id long, component long")
    stored = spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets)], "doc_id long, shingles array<long>")
    found = {(r.a, r.b) for r in near_dedup.candidates(members, stored, similar).collect()}
    alike = {(a, b) for b in range(240) for a in range(b) if component[a] != component[b] and 100 * len(sets[a] & sets[b]) >= similar * len(sets[a] | sets[b])}
    assert alike <= found and len(alike) > 100
    assert all(component[a] != component[b] for a, b in found)


def test_letters_of_one_form_are_told_apart_by_their_rare_shingles(spark):
    """400 sets (made up) that are 82 percent alike give no pair to compare but the one that is similar."""
    sets = [[*range(1000), *range(1000 * (i + 1), 1000 * (i + 1) + 110)] for i in range(400)]
    sets[399] = [*sets[0][:-20], *range(500_000, 500_020)]
    members = spark.createDataFrame([(i, i) for i in range(400)], "id long, component long")
    found = near_dedup.candidates(members, spark.createDataFrame(list(enumerate(sets)), "doc_id long, shingles array<long>"), 85).collect()
    assert [tuple(r) for r in found] == [(0, 399)]


def test_repeated_bytes_match_a_count_of_all_strings(documents):
    rows = [(r.text or "").encode() for r in documents.collect()]
    seen: dict[bytes, int] = {}
    for data in rows:
        for i in range(len(data) - 399):
            seen[data[i : i + 400]] = seen.get(data[i : i + 400], 0) + 1
    expected = []
    for data in rows:
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - 399):
            if seen[data[i : i + 400]] > 1:
                gone[i : i + 400] = True
        if gone.any():
            expected.append((int(gone.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes()))
    found = [(r.n_removed, bytes(r.kept)) for r in repeats.repeats(documents).dropDuplicates(["id", "mark"]).collect()]
    assert set(found) == set(expected) and len(found) >= 5
    cleaned = repeats.without_repeats(documents)
    assert cleaned.columns == documents.columns and cleaned.count() == len(rows)
    assert repeats.without_repeats(empty(documents)).count() == 0


@pytest.mark.parametrize("words", [10, 150])
def test_a_line_that_a_text_repeats_is_sought_once_for_it(spark, words):
    """Texts made up of one line, said 30 or 60 times, between words of their own."""
    line, ends = prose(words) + " ", [prose(80) + " " for _ in range(4)]
    texts = [ends[0] + line * 30 + ends[1], ends[2] + line * 60 + ends[3]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    places = {r.id: len(r.stretches) for r in repeats.repeated_places(repeats.named(docs)).collect()}
    assert places[1] <= places[0] + 3 and places[0] < 30
    seen: dict[bytes, int] = {}
    for data in (t.encode() for t in texts):
        for i in range(len(data) - 399):
            seen[data[i : i + 400]] = seen.get(data[i : i + 400], 0) + 1
    found = {r.doc_id: r.n_removed for r in repeats.repeats(docs).collect()}
    for i, data in enumerate(t.encode() for t in texts):
        assert found[i] == len({j for k in range(len(data) - 399) if seen[data[k : k + 400]] > 1 for j in range(k, k + 400)})


def test_every_document_comes_with_the_text_that_is_left(documents, scratch):
    documents.select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    found = repeats.repeated_passages(documents.sparkSession, scratch).collect()
    expected = repeats.without_repeats(documents).collect()
    assert sorted((r.doc_id or -1, r.text.replace("\ufffd", "")) for r in found) == sorted((r.doc_id or -1, r.text or "") for r in expected)
    for r in found:
        assert r.n_removed == 0 or len(r.text.encode()) < r.n_bytes
        assert "\ufffd" in r.text or hashlib.sha256(r.text.encode()).hexdigest() == r.kept_sha256


def test_only_texts_that_a_join_may_need_are_moved_for_it(spark):
    rows = spark.range(20_000).selectExpr("id", "xxhash64(id) mark", "string(id) text")
    chosen = rows.where("id % 10 = 0").select("id", "mark")
    found = repeats.likely(rows, chosen, ["id", "mark"])
    assert found.columns == rows.columns and found.join(chosen, ["id", "mark"]).count() == 2000
    assert found.count() < 2100


def test_one_row_of_each_group_keeps_its_text(spark):
    clean, other = prose(120), prose(120)
    rows = [(5, clean), (5, clean), (None, clean), (3, other), (None, PASSAGE), (None, PASSAGE), (8, None)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    found = corpus_pipeline.remove_repeated_passages(spark, kept, "").collect()
    assert {(r.doc_id, r.text) for r in found} == {(5, clean), (3, other), (None, PASSAGE), (8, None)} and len(found) == 4


def test_passages_of_over_50_words_are_removed_whatever_their_bytes_and_white_space(spark):
    short, long, few = " ".join("abcdefghijklmnopq" * 3), " ".join(f"w{i:03}" for i in range(51)), " ".join(f"v{i:04}" for i in range(40))
    texts = [f"<{i}> {short} <{i}> {long.replace(' ', ' ' * (i + 1))} <{i}> {few} <{i}>" for i in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(corpus_pipeline.remove_repeated_passages(spark, docs, ""))
    for i in range(3):
        assert found[i].text == f"<{i}> <{i}> <{i}> {few} <{i}>"


def test_fingerprints_follow_the_next_document(documents):
    found = fingerprints.fingerprints(documents.where("doc_id is not null").dropDuplicates(["doc_id"]))
    rows = by_id(found)
    for i, text in enumerate(TEXTS):
        change = fingerprints.edited(text or "", TEXTS[i - 1] or "")
        assert rows[i].edited_sha256 == hashlib.sha256(change.encode()).hexdigest()
    assert rows[6].fingerprint == rows[7].fingerprint and rows[7].near_next == 1.0
    assert fingerprints.fingerprints(documents).count() == len(TEXTS) + 2
    assert fingerprints.fingerprints(empty(documents)).count() == 0
    assert (7, 6) in {(r.doc_id, r.copy_of) for r in fingerprints.near_copies(documents).collect()}


def test_near_copies_match_all_pairs_among_letters_of_one_form(spark):
    form, texts = prose(600).split(), []
    for i in range(40):
        words = list(form)
        for k in range(22):
            words[27 * k + 5] = f"n{i // 2 if k < 8 else i}x{k}"
        texts.append(" ".join(words))
    sets = [{t[j : j + 12] for j in range(len(t) - 11)} for t in (text.encode() for text in texts)]
    expected = {(a, b) for a in range(40) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    found = fingerprints.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.copy_of) for r in found} == expected and len(expected) >= 20


def test_nearest_vectors_match_all_products(spark):
    random_rows = np.random.default_rng(1).normal(0, 0.2, (300, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(random_rows)] + [(300, rows_copy := random_rows[7].tolist()), (301, rows_copy)]
    odd = [(400, None), (450, []), (500, [float("nan")] * 8), (550, [None] * 8), (600, [float("inf")] * 8), (None, rows_copy)]
    vectors = nearest.whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    found: dict[int, list] = {}
    for r in nearest.nearest(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows}
    assert found == {q: sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:5] for q in whole if q % 50 == 0}


def test_archives_store_equal_payloads_once_and_reject_damage(spark, scratch):
    page = "<p>é</p>" * 40
    rows = [(3, "http://a/é b", page), (1, None, page), (2, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", page)]
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"file://{scratch}/warc")
    found = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert (found[3].record_type, found[3].refers_to, found[3].payload_bytes) == ("revisit", 1, len(page.encode()))
    assert {found[i].record_type for i in (1, 2, 4, 5, None)} == {"response"} and len(found) == len(rows)
    member = warc.record_bytes(1, "u", b"abc", hashlib.sha256(b"abc").hexdigest(), None, "2024-01-01T00:00:00Z")
    assert len(list(warc.read_records(io.BytesIO(member * 3)))) == 3
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(member[:-20])))


def test_article_text_without_what_surrounds_it(spark):
    def page(i: int) -> str:
        return (
            f'<html><head><title>t</title></head><body><div class="header"><h1>Site</h1></div><nav>menu</nav><div id="main">'
            f'<h1>Title {i} &amp; more</h1><p class="ad">Buy</p><p>One<br>two&nbsp; <a href="x>y">three</a> {i}<p>Seen on all pages</div>'
            f'<section id="comments"><p>Nice {i}</p></section><form>f</form><script>"<p>no</p>"</script><footer>end</footer></body>'
        )

    rows = [(i, f"https://h/{i}", page(i)) for i in range(12)] + [(50, None, None), (51, "bad url", "<p>alone</p>")]
    found = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title 3 & more\nOne two three 3\nSeen on all pages"
    assert found[50] == "" and found[51] == "alone"


def test_copies_of_an_article_keep_their_text(spark):
    article = f"<div><h1>Title</h1><p>{BASE}</p></div>"
    rows = [(i, "https://same/a", article) for i in range(12)]
    rows += [(20 + i, f"https://mirror/{i}", f"{article}<!-- {i} -->") for i in range(12)]
    rows += [(40 + i, "https://plain/a", f"<p>{BASE}") for i in range(12)]
    found = html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in found if r.page_id < 40} == {f"Title\n{BASE}"} and {r.text for r in found if r.page_id >= 40} == {BASE}


@pytest.mark.parametrize("around", ['body class="has-sidebar"', 'div id="content-sidebar-wrap"', "form", 'main class="header-menu"'])
def test_names_do_not_hide_the_container_of_the_article(around):
    page = f'<{around}><h1>Title</h1><p>{BASE}</p><div class="sidebar">Links</div></{around.split()[0]}><div class="cookie">We use</div>'
    assert [b.text for b in html_text.blocks(page)] == ["Title", BASE]


def test_quality_rules_separate_held_out_documents(spark):
    rows = [(i, prose(60) if i % 2 else " ".join(w.upper() + "!!" for w in prose(60).split())) for i in range(600)]
    documents = spark.createDataFrame([*rows, (700, None), (701, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(600)], "doc_id long, quality int, toxic int")
    found = quality.scored(documents, labels).collect()
    held_out = [r for r in found if r.held_out and r.doc_id < 600]
    assert len(held_out) > 80 and all(r.predicted == r.doc_id % 2 for r in held_out)
    assert len(found) == 602 and all(0 <= r.score <= 1 for r in found)
    # A shared id or none changes nothing for a row: its own text decides.
    good, bad = rows[1][1], rows[0][1]
    shared = documents.union(spark.createDataFrame([(1, bad), (None, good), (None, bad)], documents.schema))
    kept = quality.good_documents(shared, labels)
    assert kept.columns == documents.columns and kept.where("doc_id < 600").count() == 300
    assert [r.text for r in kept.where("doc_id is null").collect()] == [good]
    assert {r.score for r in quality.scored(documents, labels.where("doc_id < 0")).collect()} == {0.5}


def test_texts_over_a_megabyte_are_encoded_whole(spark):
    """Portions are bounded in bytes, but a text that is longer than one stays whole."""
    model = tokenizer_file("byte_bpe_50k.json")
    texts = {1: prose(30), 2: prose(450_000), 3: prose(10), 4: None, 5: prose(250_000)}
    library = tokenizer(open(model, encoding="utf-8").read())
    found = by_id(bpe.decode(bpe.encode(spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1), model), model))
    assert len(texts[2].encode()) > 2 << 20
    for i, text in texts.items():
        assert np.frombuffer(found[i].ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert found[i].text == (text or "")


def test_new_words_leave_the_remembered_ones_in_place():
    memory, asked = Memory(), []

    def letters(words: list[bytes]):
        asked.extend(words)
        return ragged([list(w) for w in words])

    for text in (b"one two three two", b"", b"two four", b"zero one five four six", b"one two"):
        words, before = Words([text], before_words), memory.table
        rows = memory.rows(words, letters)
        assert bytes(words.per_text(rows)[0].tolist()) == text
        assert all(np.array_equal(old, new[: len(old)]) for old, new in zip(before, memory.table, strict=True))
    assert len(asked) == len(set(asked))
