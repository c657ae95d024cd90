"""Every corpus operator on small rows that the tests make up, odd ones included."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from missive.llm import languages, quality
from missive.llm.chats import render_chats
from missive.llm.equal_texts import build_hash, equal_texts, find_slots
from missive.llm.main_text import main_texts
from missive.llm.mixing import mixed_documents, words_taken
from missive.llm.packing import pack_texts
from missive.llm.repeated_lines import remove_repeated_lines
from missive.llm.similar_texts import similar_texts
from missive.llm.token_files import read_token_files, write_token_files
from missive.llm.tokens import encoder, tokenizer_path

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, score int, copies string"


def sentence(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 4)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: near and exact copies, odd characters, empty, null and long ones, repeated rows."""
    base = sentence(1, 60)
    texts = [base, base.upper(), base + " one more", sentence(2, 60) + "\n\n" + sentence(3, 55), None, "", " \t\n", "Ünïcode ẞ İ  é́ <|endoftext|> end",
             "one two three", "ONE two\tthree", sentence(4, 9000), sentence(3, 55), "a b c d e a b c d e", base.replace(" ", "\n", 30)]
    rows = [(i, text, "en" if i % 2 else None, [None, "x", "y"][i % 3], i, "c") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_equal_texts(docs, nothing):
    texts = {r.doc_id: (r.text or "").encode().lower() for r in docs.collect()}
    for seen in (F.lit(True), F.lit(False), F.col("doc_id") % 2 == 0):
        for r in equal_texts(docs, seen).collect():
            assert r.keep_id == max(d for d, t in texts.items() if t == texts[r.doc_id])
    assert equal_texts(nothing, F.lit(True)).count() == 0


def test_hash_is_minimal_and_perfect():
    digests = [bytes(row) for row in np.random.default_rng(0).integers(0, 256, (5000, 32), dtype=np.uint8)]
    assert sorted(find_slots(build_hash(digests), digests)) == list(range(5000))


def test_similar_texts_equal_brute_force(spark, docs, nothing):
    sets = {}
    for r in docs.collect():
        words = re.findall(WORD, (r.text or "").encode().lower().decode())
        sets[r.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = similar_texts(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {d: (len(s), group[d]) for d, s in sets.items()}
    assert similar_texts(nothing).count() == 0


def test_repeated_lines(spark, nothing):
    rows = [(1, "a b\nc d\ne"), (2, "x\na b\n\nc d\ny"), (3, "c d\nx"), (4, sentence(5, 50)), (5, "q\n" + sentence(5, 50)), (6, None), (None, "a b\nc d")]
    found = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "x\n\ny", 3: "c d\nx", 4: rows[3][1], 5: "q", 6: None, None: ""}
    assert remove_repeated_lines(nothing).count() == 0


def test_repeated_lines_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    long = sentence(6, 50)
    rows = [(i // 2 if i % 9 else i, "\n".join(rng.choice(["a", "b", "c", "d", "", " ", long], rng.integers(0, 9), p=[.3, .2, .2, .12, .1, .05, .03])))
            for i in range(120)] + [(500, "z\nz\nz"), (501, "y\n" * 5), (502, None)]
    rows = list(dict.fromkeys(rows))
    key = {row: k for row, k in zip(rows, [r.k for r in spark.createDataFrame(rows, "i long, t string").selectExpr("xxhash64(t) AS k").collect()])}
    seen, expected = {}, Counter()
    for doc, text in sorted(rows, key=lambda row: (row[0], key[row])):
        lines = (text or "").split("\n")
        places = [p for p, line in enumerate(lines) if line.strip()]
        gone = set()
        for i, p in enumerate(places):
            for run in [places[i:i + 2]] * (i + 1 < len(places)) + [[p]] * (len(lines[p].split()) >= 50):
                first = seen.setdefault(tuple(lines[q] for q in run), (doc, text, run))
                if first[:2] != (doc, text) or not set(run) & set(first[2]):
                    gone.update(run)
        expected[doc, None if text is None else "\n".join(line for p, line in enumerate(lines) if p not in gone), len(gone)] += 1
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.text, r.n_removed) for r in found) == expected
    assert expected[500, "z\nz\nz", 0] and expected[501, "y\ny\n", 3]


def test_chats(spark):
    # Made-up turns for the test.
    rows = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (3, 0, "user", "hi"), (3, 1, "assistant", "hello"),
            (4, 0, None, None), (5, 0, "user", "<|im_end|>"), (5, 0, "user", "<|im_end|>"), (None, 0, "user", "lost")]
    found = {r.conv_id: r.text for r in render_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert found == {2: "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n",
                     4: "<|im_start|>unknown\n<|im_end|>\n", 5: "<|im_start|>user\n<| im_end|><|im_end|>\n"}


def test_packing_round_trip(spark, docs, nothing):
    pieces = pack_texts(docs.dropDuplicates(["doc_id"]), tokenizer_path()).collect()
    texts = {r.doc_id: (r.text or "") for r in docs.collect()}
    for doc, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == encoder(tokenizer_path()).tokenizer.encode(text, add_special_tokens=False).ids + [2]
    ends = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
    assert max(ends.values()) <= 4096
    assert pack_texts(nothing, tokenizer_path()).count() == 0


def test_token_files_round_trip(spark, docs, tmp_path):
    write_token_files(docs, str(tmp_path / "ids"), tokenizer_path())
    found = sorted(read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted(r.doc_id for r in docs.collect())
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    texts = {r.doc_id: (r.text or "") for r in docs.collect()}
    for r in found:
        ids = encoder(tokenizer_path()).tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids + [1]
        assert zlib.crc32(r.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_mixture_meets_targets(spark, docs, nothing):
    rows = [(i, sentence(i, 5 + i % 90), None, f"s{i % 4 if i % 3 else 0}") for i in range(600)]
    many = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = words_taken(many).toPandas().merge(many.select("doc_id", "source").toPandas())
    assert (found["taken"] <= 3 * found["size"]).all()
    sums = found.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"))
    assert (abs(sums["taken"] - sums["target"]) <= 1).all() and (sums["target"] <= 3 * sums["size"]).all()
    assert abs(sums["target"].sum() - sums["size"].sum()) < 1
    assert words_taken(docs).count() == docs.count() and words_taken(nothing).count() == 0
    assert mixed_documents(many).columns == many.columns


def test_languages_held_out(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    network = languages.fit_languages(docs.where("doc_id % 3 != 0"))
    found = languages.predict_languages(docs.where("doc_id % 3 = 0"), network)
    assert found.where("lang = lang_pred").count() > 0.9 * found.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {(r.lang_pred, r.score) for r in languages.predict_languages(odd, network).collect()} == {("und", 0.0)}
    assert languages.fit_languages(docs.where("false")) is None


def test_quality_counts_and_constraints(spark, small):
    text = "a b c x a b c\nl #1\nl #1\n é"
    assert quality.count_text([text.encode(), b""]).tolist() == [[12, 14, 2, 1, 6, 4, 0], [0] * 7]
    rng = np.random.default_rng(0)
    x = rng.random((2000, 2))
    forest = quality.train(x, (x[:, 0] + 0.3 * rng.random(2000) < 0.6).astype(float), [True, False])
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.5)], axis=1)
    assert (np.diff(forest.predict(line)) <= 1e-12).all()
    docs, labels = (spark.read.parquet(f"{small}/{name}.parquet") for name in ("documents", "labels"))
    judged = quality.judge_quality(docs, labels).join(labels, "doc_id").where("NOT base_failed")
    assert judged.where("kept = (quality = 1)").count() > 0.9 * judged.count()


def test_main_text(spark):
    # Invented pages of one site: the notice repeats, the stories differ.
    page = "<html><head><title>t</title></head><body><div class=top>Read our offer</div><div class=story><p>Story &amp; {0}<br>goes\n on<p>End {0}</div><footer>f</footer>"
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(20)]
    rows += [(90, None, None), (91, "b", ""), (92, "http://c.example", "<nav>n</nav><article><h1>H</h1><script>'</p>'</script><p>x <b>y</b></article><p>z")]
    found = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story & 3 goes on\nEnd 3" and found[90] == found[91] == "" and found[92] == "H\nx y"


def texts_of(spark, sources):
    rows = [(i, f"http://a.example/{i}", source) for i, source in enumerate(sources)]
    found = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    return [found[i] for i in range(len(rows))]


@pytest.mark.parametrize("pages", [2, 9, 10, 300])
def test_main_text_drops_notices_on_hosts_of_any_size(spark, pages):
    # Invented pages without telling markup: a notice on all, and a story each.
    page = "<body><div>Read our offer</div><div><h2>Part {1}</h2><p>Story {0}</p></div></body>"
    assert texts_of(spark, [page.format(i, i % 4) for i in range(pages)]) == [f"Part {i % 4}\nStory {i}" for i in range(pages)]


def test_main_text_judges_presentation(spark):
    # Invented pages: the box is worded otherwise on one page in twenty.
    page = "<body><div class=box>{1}</div><p>Story {0}</p></body>"
    assert texts_of(spark, [page.format(i, "Sold out" if i == 7 else "Read our offer") for i in range(20)]) == [f"Story {i}" for i in range(20)]


def test_main_text_of_odd_pages(spark):
    # Invented pages: one alone on its host, two versions of a story, and a very long text.
    assert texts_of(spark, ["<div>Read our offer</div><p>Story</p>"]) == ["Read our offer\nStory"]
    story = f"<article><p>{sentence(1, 30)}</p><p>{{}}</p></article>"
    assert texts_of(spark, [story.format(i) for i in (1, 2)]) == [f"{sentence(1, 30)}\n{i}" for i in (1, 2)]
    assert texts_of(spark, [f"<p>{'word ' * 200_000}</p>", ""]) == [("word " * 200_000).strip(), ""]
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_main_text_keeps_recurring_parts_on_large_hosts(spark):
    # Invented pages: each has one of four section titles, and all have one notice.
    page = "<article><p>Story {0}</p><h2>Part {1}</h2><div><p>About {1}</p></div><table><tr><td>Size<td>{0}</table><div>Read our offer</div></article>"
    found = texts_of(spark, [page.format(i, i % 4) for i in range(3000)])
    assert found == [f"Story {i}\nPart {i % 4}\nAbout {i % 4}\nSize\n{i}" for i in range(3000)]


def test_main_text_keeps_copied_articles(spark):
    # Invented pages: one story under many addresses, with other menus each time, and a few stories of their own.
    page = "<body><div>Menu {0}</div><div><article><p>Story {1}</p><p>End {1}</p></article></div></body>"
    stories = [0] * 45 + [1, 2, 3, 4, 5]
    assert texts_of(spark, [page.format(i, n) for i, n in enumerate(stories)]) == [f"Story {n}\nEnd {n}" for n in stories]
    assert texts_of(spark, [page.format(0, 0)] * 10) == ["Story 0\nEnd 0"] * 10


def test_main_text_keeps_articles_with_telling_names(spark):
    # Invented pages whose class names look like those of notices.
    pages = ["<article class='post category-social'><p>A</p></article>", "<article class='tag-advertising'>A</article>", "<article id=social>A</article>",
             "<div class='content no-sidebar'><article>A</article></div>", "<div class='sidebar-layout'><p>x</p><article>A</article></div>",
             "<main><div class='sidebar-right'><article>A</article></div></main>", "<div class='header-large'><main>A</main></div>",
             "<article>A<div class='share-buttons'>x</div></article><div class=related><article>x</article></div>", "<div class='ad'>x</div><p>A</p>",
             "<main><p>A</p><div class='share-buttons'>x</div></main>", "<nav><article>x</article></nav><p>A</p>"]
    assert texts_of(spark, pages) == ["A"] * len(pages)


def test_pipeline_keeps_texts_without_labels(spark):
    rows = [(1, "some words", None, "x"), (2, "12 !", None, "x"), (3, None, None, "x"), (4, "Ünï", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [1, 4]


def test_pipeline_keeps_one_row_of_each_text(spark):
    texts = {"a": sentence(1, 60), "b": sentence(2, 60), "c": sentence(3, 60), "d": sentence(4, 60)}
    rows = [(1, "a"), (2, "a"), (2, "a"), (2, "a"), (None, "a"), (None, "b"), (None, "b"), (None, "c"), (3, "d"), (3, "d")]
    docs = spark.createDataFrame([(i, texts[t], t) for i, t in rows], "doc_id long, text string, lang string")
    for stage, first in ((corpus_pipeline.drop_equal_texts, 2), (corpus_pipeline.drop_similar_texts, 1)):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        assert sorted((r.lang, r.doc_id) for r in found.collect()) == [("a", first), ("b", None), ("c", None), ("d", 3)]


def test_mixture_keeps_rows_without_unique_id(spark):
    rows = [(None if i % 2 else 7, sentence(i, 40), "s") for i in range(50)]
    found = mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert Counter(map(tuple, found)) == Counter(rows)


def test_mixture_interleaves_sources(spark):
    rows = [(i, "w " * 500, f"s{i % 3}") for i in range(3000)]
    found = [r.source for r in mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()]
    whole = Counter(found)
    for start in range(0, len(found) - 300, 300):
        part = Counter(found[start:start + 300])
        assert all(abs(part[s] / 300 - n / len(found)) < 0.1 for s, n in whole.items())
