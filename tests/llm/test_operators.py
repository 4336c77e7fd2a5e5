"""Each operator against a plain version, on rows made up for the test.

Rows include nulls, empty and long texts, repeated rows and clashing column names.
"""

import base64
import itertools
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from riskframe.llm import (
    byte_bpe,
    decontamination,
    interpolation,
    language,
    line_runs,
    near_duplicates,
    page_text,
    secret_scan,
    toxicity,
    vector_search,
)

DOCS = "doc_id long, text string"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def words(n, seed=0, size=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def test_tokens_equal_the_rank_encoder_and_decode_back(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    plain = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    texts = [None, "", " ", "<|endoftext|>", "a" * 20_000, "don't  stop\n\n x\t y 🙂漢字½_²"]
    texts += ["".join(rng.choice("ab'sé1½_ \n\t\x1c\x85漢!🙂") for _ in range(50)) for _ in range(200)]
    vocabulary = byte_bpe.read_vocabulary()
    rows = (spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("t", byte_bpe.encoder(vocabulary)("text"))
            .withColumn("back", byte_bpe.decoder(vocabulary)("t.ids")).collect())
    for row in rows:
        text = row.text or ""
        assert row.t.ids == plain.encode_ordinary(text)
        assert bytes(row.back) == text.encode()
        assert row.t.starts == plain.decode_with_offsets(row.t.ids)[1]


def test_tokens_are_encoded_and_decoded_by_one_worker(spark, capsys):
    texts = [None, "", "<|endoftext|>", "don't  stop\n\n 🙂漢字½"]
    vocabulary = byte_bpe.read_vocabulary()
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    tokens = corpus_pipeline.encode_tokens(spark, docs, "")
    tokens.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    apart = docs.select("doc_id", byte_bpe.encoder(vocabulary)("text")["ids"].alias("ids"))
    assert {r.doc_id: (r.token_ids, r.round_trip) for r in tokens.collect()} == {r.doc_id: (r.ids, True) for r in apart.collect()}


def test_workers_hold_little_more_than_a_slice_of_the_texts():
    texts = [" ".join(words(300, seed)) for seed in range(8000)]
    batches = [pa.record_batch({"doc_id": range(i, i + 1000), "text": texts[i:i + 1000]}) for i in range(0, 8000, 1000)]
    peaks = []
    for step in (near_duplicates._pack(5, 5), decontamination._windows("doc_id", [8], np.arange(9))):
        tracemalloc.start()
        for _ in step(iter(batches)):
            pass
        peaks.append(tracemalloc.get_traced_memory()[1] >> 20)
        tracemalloc.stop()
    assert peaks[0] < 65 and peaks[1] < 40, peaks


def test_repeated_lines_stay_in_the_largest_document(spark):
    shared = "A line that several documents share"
    texts = [None, "", shared, f" {shared.upper()}\t\nown", f"{shared}\n{shared}", "short\nshort", "short", "short", shared[:25], shared[:25]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, shared, "x")], DOCS + ", line string")
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped, r.line) for r in line_runs.drop_repeated_lines(docs).collect()}
    assert got[2] == ("", 1, 1, "x") and got[3] == ("own", 2, 1, "x")
    assert got[4] == (texts[4], 2, 0, "x")
    assert got[None] == (shared, 1, 0, "x")
    assert all(got[i][2] == 0 for i in (0, 1, 5, 6, 7, 8, 9))
    assert line_runs.drop_repeated_lines(docs.limit(0)).count() == 0


def plain_components(texts):
    sets = {}
    for i, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    return {(i, len(sets[i]), label[i]) for i in sets}


def test_lines_made_to_share_a_polynomial_hash_stay(spark):
    # Each half is the other with a and b exchanged: such lines have equal polynomial sums modulo 2**64.
    one, two = "a", "b"
    for _ in range(12):
        one, two = one + two, two + one
    docs = spark.createDataFrame([(1, one), (2, one), (3, two)], DOCS)
    assert {(r.doc_id, r.text, r.n_dropped) for r in line_runs.drop_repeated_lines(docs).collect()} == {(1, one, 0), (2, one, 0), (3, two, 0)}
    again = docs.unionAll(spark.createDataFrame([(4, one.upper())], DOCS))
    assert {r.doc_id: r.n_dropped for r in line_runs.drop_repeated_lines(again).collect()} == {1: 1, 2: 1, 3: 0, 4: 0}


@pytest.mark.parametrize("block", [2000, 3])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng, base = random.Random(1), words(60, 2)
    texts = [None, "", "one", "ONE", "two words", " ".join(base), " ".join(base)]
    for _ in range(45):  # copies around the threshold, so that links form chains
        copy = list(base)
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(60)] = f"n{rng.randrange(999)}"
        texts.append(" ".join(copy))
    texts = list(enumerate(texts))
    got = near_duplicates.near_duplicates(spark.createDataFrame(texts, DOCS)).collect()
    assert {tuple(r) for r in got} == plain_components(texts)


def test_group_whose_members_link_with_some_others_only(spark):
    # Each copy lacks other words of one text, so that about half of all pairs link.
    rng, base = random.Random(3), words(100, 9)
    gaps = [set(rng.sample(range(100), 3)) for _ in range(120)]
    rows = [(i, " ".join(w for at, w in enumerate(base) if at not in gap)) for i, gap in enumerate(gaps)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for i, t in rows}
    groups = {i: i for i in sets}
    linked = 0
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                linked += 1
                old, new = max(groups[a], groups[b]), min(groups[a], groups[b])
                groups = {i: new if g == old else g for i, g in groups.items()}
    assert 0 < linked < 120 * 119 / 2
    assert {r.doc_id: r.component_id for r in found} == groups


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([(None, "a b")], DOCS)).count() == 0


def test_top_k_equals_full_search(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(300)]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [0.0] * 6)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0 or vec_id = 903"), k=5).collect()
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows + odd[3:]}
    for q in [*range(0, 300, 50), 903]:
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:5]
        assert [(r["rank"], r.vec_id, r.score) for r in sorted(got) if r.query_id == q] == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]


def test_queries_that_read_a_block_together_find_what_each_would_alone():
    rng = np.random.default_rng(4)
    rows, ids = rng.integers(-9, 10, (600, 3)), rng.permutation(600)
    queries, query_ids = np.vstack([rows[:40], np.zeros((1, 3), dtype=int)]), np.append(ids[:40], 900)
    lists = np.ascontiguousarray(np.argsort(rows, axis=0).T)
    found = list(zip(*(part.tolist() for part in vector_search.threshold_search(queries, query_ids, ids, rows, lists, 5))))
    for query, query_id in zip(queries, query_ids):
        best = sorted((-int(row @ query), int(i)) for i, row in zip(ids, rows) if i != query_id)[:5]
        assert sorted((-score, i) for q, i, score in found if q == query_id) == best


def test_parts_of_credentials(spark):
    key, token = "AKIA" + "Z9" * 8, "aB3" * 12  # made up for the test
    texts = [None, "", f"é password = 'hunter22' {key}", f"{key} then {token}", f"only {token}", "secret=abc", "f" * 24]
    rows = secret_scan.scan(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    got = {r.doc_id: [(secret_scan.KINDS[s.kind].name, texts[r.doc_id][s.start:s.end]) for s in r.secrets] for r in rows}
    assert got == {0: [], 1: [], 2: [("assign", "password = 'hunter22"), ("access", key)], 3: [("access", key), ("random", token)],
                   4: [], 5: [], 6: [("hex", "f" * 24)]}


def linked(spark, texts):
    rows = secret_scan.scan(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    return {r.doc_id: [secret_scan.KINDS[s.kind].name for s in r.secrets] for r in rows}


def test_long_parts_before_a_key(spark):
    key, token = "AKIA" + "Z9" * 8, "aB3" * 200  # made up for the test
    texts = [f"{token} {key}", " " * 150 + token[:60] + " " * 195 + key, " " * 150 + token[:60] + " " * 201 + key, f"{key} {token}"]
    assert linked(spark, texts) == {0: ["random", "access"], 1: ["random", "access"], 2: ["access"], 3: ["access", "random"]}


def test_weak_parts_that_complete_each_other(spark):
    token, url = "aB3" * 12, "https://db.example.org/x"  # made up for the test
    texts = [f"login: bob, then {token} at {url}", f"login: bob at {url}", f"{token} for login: bob", f"{url}?{token} and {url}",
             f"login: bob{' ' * 201}{token}", f"login: {token}"]
    assert linked(spark, texts) == {0: ["user", "random", "endpoint"], 1: [], 2: ["random", "user"], 3: [], 4: [], 5: []}


def test_weak_parts_within_strong_ones_and_clashing_columns(spark):
    token = "aB3" * 12  # made up for the test
    texts = [f"login: bob password={token}", f"password={token} " * 3 + "login: bob"]
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts)], DOCS + ", doc string, digest string, c0 int")
    found = secret_scan.scan(docs)
    assert found.columns == [*docs.columns, "secrets"]
    assert {r.doc_id: [secret_scan.KINDS[s.kind].name for s in r.secrets] for r in found.collect()} == {
        0: ["user", "assign"], 1: ["assign"] * 3 + ["user"]}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    stems = {"aa": ["the", "thing", "with", "and", "ing"], "bb": ["que", "los", "ción", "ñada", "para"]}
    rows = [(i, " ".join(rng.choice(stems[l]) + rng.choice(["", "s"]) for _ in range(30)), l) for i in range(40) for l in stems]
    docs = spark.createDataFrame(rows + [(99, "what", None), (98, None, "aa")], DOCS + ", lang string")
    model = language.train(docs.where("doc_id < 30"), language.read_pieces())
    found = language.predict(docs.where("doc_id >= 30"), model).collect()
    assert all(r.lang_pred == ("und" if r.text is None else r.lang) for r in found if r.lang)
    assert all(0 <= r.score <= 1 for r in found)
    nothing = language.train(docs.limit(0), language.read_pieces())
    assert {r.lang_pred for r in language.predict(docs, nothing).collect()} == {"und"}


def test_long_words_sum_every_segmentation():
    pieces = language.read_pieces()
    rng = np.random.default_rng(2)
    chances = rng.random((len(pieces) + 1, 2)) / len(pieces)
    chances[-1] = 0
    model = language.Model(["aa", "bb"], pieces, chances)
    texts = ["ありがとうございました" * 30, "x", "漢字" * 200, "abc" * 9, "ありがとうございました"]  # the first word is a piece of 33 bytes
    raw = np.frombuffer("".join(texts).encode(), dtype=np.uint8)
    ends = np.cumsum([len(t.encode()) for t in texts])
    begins = ends - [len(t.encode()) for t in texts]
    known = dict(zip(pieces.tolist(), chances.tolist()))
    for begin, end, found in zip(begins, ends, language.long_words(raw, begins, ends, model)):
        for i in range(2):  # plain sums of logarithms
            sums = [0.0]
            for to in range(begin + 1, end + 1):
                start = np.arange(max(begin, to - language.LONGEST), to)
                hashes = language.span_hashes(raw, start, np.full(len(start), to)).tolist()
                ways = [sums[s - begin] + np.log(known[h][i]) for s, h in zip(start, hashes) if h in known]
                sums.append(np.logaddexp.reduce(ways))
            assert found[i] == pytest.approx(sums[-1])


def test_benchmark_items_with_other_values(spark):
    item = "A train with 40 cars leaves the station and each of its cars carries 12 tons of grain to Paris and then 40 more"
    texts = [None, "", item, "Before. " + item.replace("40", "55").replace("12", "7") + ". After.",
             item.replace("40", "55", 1), "Nothing of the kind is asked in this text at all, only words.",
             item.replace("40", "55", 1).replace("12", "7").replace("Paris", "Rome")]
    got = decontamination.contaminated(spark.createDataFrame(list(enumerate(texts)), DOCS),
                                       spark.createDataFrame([(7, item), (8, None), (9, "Two words")], "item_id long, text string"))
    found = {(r.doc_id, r.item_id): r.changed_slots for r in got.collect()}
    # Text 4 copies 20 words in a row; in text 6, 40 stands for two values and too few words in a row are the same.
    assert set(found) == {(2, 7), (3, 7), (4, 7)} and found[2, 7] == 0 and found[3, 7] > 0


def leaks(spark, texts, items):
    found = decontamination.contaminated(spark.createDataFrame(list(enumerate(texts)), DOCS),
                                         spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    return {(r.doc_id, r.item_id) for r in found.collect()}


def test_benchmark_items_made_of_values(spark):
    items = ["Compute 12 + 34 - 5 * 6", "Continue 2 3 5 7 11 13 17 19 23 29 31 37 41 43", "Sort Ann Bob Carl Dora Emil Fay Gus Hal by age"]
    texts = [f"Try this. {item}. Done." for item in items] + ["Compute 99 + 34 - 5 * 7", "Rows 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15"]
    assert leaks(spark, texts, items) == {(0, 0), (1, 1), (2, 2), (3, 0)}


def test_arithmetic_with_other_numbers(spark):
    items = ["What is 12 + 34 - 5 * 6 + 71 = ?", "Calls on 12-03-2024 and 13-04-2025 or 11/05/2023", "Sort Ann, Bob, Carl, Dora, Emil, Fay by age"]
    texts = ["Now, what is 7+21 - 3*9+15?", "What is 7 + 21 * 3 - 9 + 15", "Calls on 10-01-1999 and 15-07-2001 or 16/08/2002",
             "Sort Hal, Ida, Jon, Kim, Leo, May by age", "What is 7 + 7 - 3 * 9 + 15", "+1 + 2"]
    assert leaks(spark, texts, items) == {(0, 0)}


def test_short_benchmark_items_in_running_text(spark):
    items = ["What is the capital of the largest country in Europe", "How many legs has a spider", "What is 2+2?", "Photosynthesis",
             "小明有多少个苹果和梨", "Name the\nred planet"]
    texts = ["They asked me What is the capital of the largest country in Europe and I left", "so “How many legs has a spider” was easy",
             "asked what is 2+2 again", "First. Photosynthesis. Then more", "老师问小明有多少个苹果和梨。他不知道", "please name the red planet now",
             "what is 2-2", "We explain photosynthesis here", "小明有苹果", None, "",
             "They asked me What is the capital of the largest country in Asia and I left"]
    assert leaks(spark, texts, items) == {(i, i) for i in range(6)} | {(11, 0)}


def test_toxic_texts_are_told_apart(spark):
    # "vile" and "foul" stand for toxic words; as in real texts, most other words are rare.
    rng = random.Random(6)
    rows = [(i, " ".join(words(40, i, 20_000) + ([rng.choice(["vile", "foul"])] * 2 if i % 4 == 0 else [])), int(i % 4 == 0), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, DOCS + ", toxic int, quality int")
    chain = toxicity.train(docs.select("doc_id", "text"), docs.where("doc_id < 300").select("doc_id", "toxic", "quality"), ["quality", "toxic"])
    held = docs.where("doc_id >= 300").select("toxic", toxicity.scorer(chain)("text").alias("p")).collect()
    assert sum((r.p.toxic >= 0.5) == bool(r.toxic) for r in held) >= 95  # of 100
    nothing = toxicity.train(docs.select("doc_id", "text"), docs.limit(0), ["quality", "toxic"])
    odd = spark.createDataFrame([(1, None), (2, "")], DOCS).select(toxicity.scorer(nothing)("text").alias("p")).collect()
    assert all(r.p.toxic < 0.01 for r in odd)


def test_article_text():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Menu</a></nav><div class="cookie-notice">We use
      cookies</div><article><h1>Head &amp; tail</h1><p>First   <b>bold</b><br>line.<p>Short.</p><form>Your name</form></article>
      <section id="comments"><p>I disagree with all of this, said a reader.</p></section><footer>&copy; me</footer></body></html>"""
    assert page_text.main_text(page) == "Head & tail\n\nFirst bold line.\n\nShort."
    assert page_text.main_text(None) == page_text.main_text("<nav>x</nav>") == page_text.main_text("<!--") == ""
    assert page_text.main_text("<div class=menu>a</div><div><p>" + "Plain text. " * 20 + "</div>") == ("Plain text. " * 20).strip()


@pytest.mark.parametrize("listed", ["<select>" + "<option>Land" * 300 + "</select>", "<nav><ul>" + "<li>Land" * 300 + "</nav>",
                                    "<nav>" + "<span>Land" * 300 + "</nav>", "<ul><li class=menu>Menu<li>Land</ul>"])
def test_article_after_elements_without_end_tags(listed):
    assert page_text.main_text(f"<body>{listed}<article><p>The article.</article>") == "The article."


def test_page_text_keeps_short_paragraphs_beside_a_very_long_one():
    blocks = ["Short paragraph. " * 4] * 60 + ["long " * 600] + ["Short paragraph. " * 4] * 60
    page = "<nav>Menu</nav><article>" + "".join(f"<p>{block}</p>" for block in blocks) + "</article>"
    assert page_text.main_text(page) == "\n\n".join(block.strip() for block in blocks)


def test_items_end_where_the_next_begins():
    rows = "<table><tr><td class=menu>Menu<td>One<tr><td>Two<table><tr><td>Inner</table></table>"
    assert page_text.main_text(f"<article><ul><li class=menu>Menu<li>Point</ul>{rows}</article>") == "Point\n\nOne\n\nTwo\n\nInner"


@pytest.mark.parametrize("start", ["<article class='post has-sidebar'>", "<article class=tag-social>", "<article class=comments-open>", "<main class=widget>",
                                   "<div class=widget><article>", "<div class=page-with-sidebar>", "<div class=sidebar-left><div><main>"])
def test_class_names_do_not_hide_the_article(start):
    teaser = "<div class=related-posts><article>More</article></div><div id=comments><article class=comment>" + "No! " * 50 + "</article></div>"
    assert page_text.main_text(f"<body>{start}<p>The article.</p></article></main></div></div></div>{teaser}") == "The article."


STORY = "The river rose in the night, and by morning the lower fields were gone. People spoke of little else. " * 3
CARD = "<article class='card'><h3>Other story</h3><a href='/x'>Read on</a></article>"


@pytest.mark.parametrize("page", [
    f"<div class='text'><p>{STORY}</p></div>{CARD}",
    f"{CARD * 6}<div><div><p>{STORY}</p></div></div>",
    f"<main><p>{STORY}</p></main><div><p>Made with care in a small town by the sea.</p></div>",
    f"<article><p>{STORY}</p></article><div><p>We deliver to every country, every day of the week.</p></div>",
    f"<table><tr><td><a href='/'>Home</a><td><p>{STORY}</p></table>",
    f"<section id='post'><p>{STORY}</p></section><section><ul>{'<li><a href=x>Link</a>' * 30}</ul></section>",
])
def test_story_is_found_on_pages_of_many_kinds(page):
    text = page_text.main_text(f"<html><head><title>T</title></head><body><nav>Menu</nav>{page}<footer>End</footer></body></html>")
    assert STORY.strip() in text and len(text) < len(STORY) + 20


def test_word_model_counts_and_sums(spark):
    texts = [(i, None if i == 3 else " ".join(words(30, i % 50, 60))) for i in range(200)]
    rows = interpolation.score_texts(spark.createDataFrame(texts, DOCS), F.col("doc_id") % 7 == 2).collect()
    counts = {}
    tokens = {i: [*(t or "").split(), None] for i, t in texts}
    for i, t in tokens.items():
        for w in t if i % 7 != 2 else []:
            counts[w] = counts.get(w, 0) + 1
    n, v = sum(counts.values()), len(counts)
    for r in rows:
        t = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(w in counts for w in t), n)
        assert r.base_score == pytest.approx(sum(np.log10((counts.get(w, 0) + 1) / (n + v + 1)) for w in t))
    assert len(rows) == 200 and sum(r.score for r in rows) > sum(r.base_score for r in rows)
