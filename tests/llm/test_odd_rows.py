"""Small tables with nulls, repeated rows, clashing column names, very long texts and no rows at all."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from feedstar.llm import adaptive_quality, line_dedup, page_text, passage_index, sentence_pieces, sharding, simhash, token_counts, toxicity, url_templates
from feedstar.llm.components import connected_components
from feedstar.llm.hash_index import HashIndex
from feedstar.llm.jobs import tokenizer_file

# The extra columns have names that operators use for their own results.
SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, fingerprint string, "
    "n_words string, hash string, shard string, high string, ids string, n_lines string, component_id string"
)
EXTRA = ["x"] * 9


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, None if i == 1 else "en", "s", 0, *EXTRA) for i, t in texts], SCHEMA)


def word(rng):
    return "".join(rng.choice("abcdefgh") for _ in range(5))


@pytest.fixture(scope="module")
def odd(spark):
    rng = random.Random(3)
    long = " ".join(word(rng) for _ in range(60_000))
    rows = [(1, None), (2, ""), (None, "no id"), (3, "a b"), (4, long), (5, long + " end"), (4, long), (6, "\n\n \n"), (7, "é" * 3000), (None, None)]
    return docs_of(spark, rows)


@pytest.fixture(scope="module")
def none(spark):
    return docs_of(spark, []).where("doc_id is not null")


def benchmark(spark, *items):
    return spark.createDataFrame([*enumerate(items), (None, None), (99, "")], "item_id bigint, text string")


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int, text string")


def operators(spark, docs):
    model = tokenizer_file("piece_bpe_32k.model")
    yield adaptive_quality.judge_quality(docs, F.col("n_words") < 1)
    yield line_dedup.drop_shared_lines(docs, 2)
    yield token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json"))
    yield sentence_pieces.encode_pieces(docs, model, decoded="text")
    yield passage_index.find_passages(docs, benchmark(spark, "a b", None), near_span=5)
    yield toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels(spark, [(1, 1, "t"), (3, 0, "t"), (4, None, "t"), (None, 1, "t")])))
    yield sharding.assign_shards(docs, 3)
    yield simhash.near_duplicate_groups(docs)


def test_every_document_row_gets_one_result(spark, odd, none):
    assert [df.count() for df in operators(spark, odd)] == [odd.count()] * 8
    assert [df.count() for df in operators(spark, none)] == [0] * 8


def test_stages_keep_the_columns(spark, odd, none, small_tables):
    for docs in (odd, none):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, small_tables)
            assert out.dtypes == docs.dtypes, name
            assert out.count() <= docs.count()


def test_pages_without_host_or_html(spark):
    schema = "page_id bigint, url string, html string, host string, text string, template string, verdict string"
    page = "<body><nav class=x><a href='/'>Home</a></nav><h1>T &amp; x</h1><div id=comments>no</div><p>one<br>two<p>three</body>"
    deep = "<div>" * 3000 + "deep" + "</div>" * 3000
    rows = [(1, None, None), (2, "http://a/1", page), (2, "http://a/1", page), (3, "://", "<p>open <b"), (4, "http://a/2", deep), (None, "x", "")]
    pages = spark.createDataFrame([(*r, "x", "x", "x", "x") for r in rows], schema)
    texts = sorted(map(tuple, page_text.extract_text(pages).select("page_id", "text").collect()), key=repr)
    article = "T & x\none two\nthree"
    assert texts == sorted([(1, ""), (2, article), (2, article), (3, "open <b"), (4, "deep"), (None, "")], key=repr)
    known = spark.createDataFrame([], "label_key bigint, good boolean")
    for table, n in ((pages, 6), (pages.limit(0), 0)):
        assert page_text.extract_text(table).count() == n
        judged = url_templates.judge_urls(table, [("block", "a/2")], known, F.col("page_id"))
        assert judged.count() == n and judged.where("verdict = 'block'").count() == min(n, 1)


def test_constant_text_of_a_host_is_template(spark):
    page = "<body><div class=top>Daily news</div><div class=text><h2>Story {0}</h2><p>Text {0}</p><p>Same end</p></div></body>"
    pages = spark.createDataFrame([(i, "http://h/x", page.format(i)) for i in range(12)], "page_id bigint, url string, html string")
    found = {r.text for r in page_text.extract_text(pages).collect()}
    assert found == {f"Story {i}\nText {i}\nSame end" for i in range(12)}


def test_blocks_of_a_single_page_are_content(spark):
    page = "<body><div class=top>Daily news</div><article id=post-{0}><h1>Story {0}</h1>{1}</article></body>"
    extra = {3: "<blockquote>Only here</blockquote>", 5: "<pre>a = 1</pre><table><tr><th>Year</table>"}
    html = [page.format(100 + i, extra.get(i, "")) for i in range(12)]
    pages = spark.createDataFrame([(i, "http://h/x", h) for i, h in enumerate(html)], "page_id bigint, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    more = {3: "\nOnly here", 5: "\na = 1\nYear"}
    assert found == {i: f"Story {100 + i}{more.get(i, '')}" for i in range(12)}
    assert len({page_text.parse_page(h).shape() for h in html}) == 3


def test_each_page_layout_decides_about_articles(spark):
    news = "<article><h1>Story {0}</h1><p>Area <math><mi>x</mi><msup><mi>y</mi><mn>{0}</mn></msup></math> ends</p></article><p>Aside {0}</p>"
    plain = "<div class=content><p>Plain {0}</p></div>"
    remark = plain + "<div class=comments><article><p>Remark {0}</p></article></div>"
    links = "<div class=content><p><a href=/>" + "Many links " * 500 + "{0}</a></p></div>"
    html = [f"<body>{(news, plain, remark)[i % 3].format(i)}</body>" for i in range(30)] + [links.format(30)]
    rows = [(i, url, h) for url in ("http://h/x", None) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    expected = {i: f"Plain {i}" if i % 3 else f"Story {i}\nArea xy{i} ends" for i in range(30)}
    found = page_text.extract_text(pages).where("page_id < 30").collect()
    assert len(found) == 60 and all(r.text == expected[r.page_id] for r in found)


def test_names_in_an_article_leave_out_what_repeats(spark):
    """Made-up pages: every article has share buttons and adverts, one has a section on related work."""
    part = '<section class="related work"><p>Earlier studies</p></section><div class="share-price"><p>Up by two</p></div>'
    rows = [
        (i, "http://h/", f"<div class='line'>{'Read more' if i % 2 else 'Stay informed'}</div><article><p>Story {i} "
         f"<span class='advert'>Buy <span>now</span></span>goes on</p>{part if i == 3 else ''}"
         f"<div class='share'><p>Send {i * 7}</p></div><div class='comments-area'><p>Nice {i}</p></div></article>", "x", "y")
        for i in range(40)
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, wrapper string, _host string")
    found = {r.page_id: r for r in page_text.extract_text(pages).collect()}
    assert {i: r.text for i, r in found.items()} == {i: f"Story {i} goes on" + "\nEarlier studies\nUp by two" * (i == 3) for i in range(40)}
    assert all((r.wrapper, r["_host"]) == ("x", "y") for r in found.values())


def test_lines_with_few_wordings_are_template_text(spark):
    rows = [(i, "http://h/", f"<div class='line'>{'Read more' if i % 2 else 'Stay informed'}</div><div class='story'>Story {i}</div>") for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    assert all(r.text == f"Story {r.page_id}" for r in page_text.extract_text(pages).collect())


def test_very_deep_blocks_keep_their_names(spark):
    deep = "<div>" * 3000 + "<nav><ul><li>Home</li></ul></nav><article><p>Story</p><div class='ad'><p>Buy</p></div><p>End</p></article>" + "</div>" * 3000
    pages = spark.createDataFrame([(1, "http://h/", deep)], "page_id bigint, url string, html string")
    assert page_text.extract_text(pages).first().text == "Story\nEnd"


def test_bad_paths_are_blocked_by_their_labels(spark):
    rows = [(i, f"http://h/{'spam' if i % 4 == 0 else 'news'}/{i}") for i in range(400)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string")
    known = spark.createDataFrame([(i, i % 4 != 0) for i in range(0, 400, 3)], "label_key bigint, good boolean")
    judged = url_templates.judge_urls(pages, [], known, F.col("page_id")).collect()
    assert all((r.verdict == "block") == (r.page_id % 4 == 0) for r in judged)


def test_each_branch_of_a_host_varies_on_its_own(spark):
    name = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    rows = [(i, f"http://h/news/{name(i)}/by/{name(i * 7)}") for i in range(400)]
    rows += [(i, f"http://h/shop/{'spam' if i % 2 else 'good'}") for i in range(400, 600)]
    rows += [(600, "http://h/" + "a/" * 20_000), (601, "http://h"), (602, None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string")
    known = spark.createDataFrame([(i, i < 400 or i % 2 == 0) for i in range(0, 600, 3)], "label_key bigint, good boolean")
    judged = {r.page_id: r for r in url_templates.judge_urls(pages, [], known, F.col("page_id")).collect()}
    assert len(judged) == len(rows)
    assert {judged[i].template for i in range(400)} == {"news/*/by/*"}
    assert {i for i, r in judged.items() if r.verdict == "block"} == set(range(401, 600, 2))


def test_unlike_sources_have_their_own_limits(spark):
    prose = " ".join(f"word{i}" for i in range(80))
    rows = [(i, prose + " #" * (60 if s == "tables" else 0), "en", s) for s in ("tables", "prose") for i in range(20)]
    rows.append((99, prose + " #" * 60, "en", "prose"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    dropped = adaptive_quality.judge_quality(docs, F.col("n_words") < 50).where("not kept").collect()
    assert [r.doc_id for r in dropped] == [99]


def test_small_deviations_from_a_uniform_group_count(spark):
    prose = [" ".join(f"word{i * j % 97}" for i in range(200)) for j in range(1, 41)]
    # Made-up outliers: a few symbols, and words of twice the usual length.
    odd = [prose[0] + " ####" * 15, " ".join(f"lengthyword{i}" for i in range(200)), " ".join(f"w{i % 97}" for i in range(200))]
    rows = [(i, text, "en", "s") for i, text in enumerate([*prose, prose[0] + " #", *odd])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    dropped = adaptive_quality.judge_quality(docs, F.col("n_words") < 50).where("not kept").collect()
    assert sorted(r.doc_id for r in dropped) == [41, 42, 43]


def test_rare_lines_take_the_other_way_with_the_same_result(spark):
    rng = random.Random(5)
    pool = [word(rng) for _ in range(40)]
    # The made-up lines differ in case and surrounding space.
    lines = [[rng.choice([str.upper, str.title, " {} ".format])(rng.choice(pool)) for _ in range(5)] for _ in range(60)]
    docs = docs_of(spark, [(i, "\n".join(t)) for i, t in enumerate([*lines, lines[0]])])
    results = [sorted(map(tuple, line_dedup.drop_shared_lines(docs, 8, broadcast_lines=n).select("doc_id", "text", "n_dropped").collect())) for n in (1, 10, 10**6)]
    assert results[0] == results[1] == results[2]
    assert 0 < sum(r[2] for r in results[0]) < 305


def test_a_crowded_shard_of_lines_has_several_tasks(spark, monkeypatch):
    docs = docs_of(spark, [(i, f"everywhere\nonly {i}\npair {i // 2}") for i in range(200)])
    expected = {(i, f"only {i}", 2) for i in range(200)}
    monkeypatch.setattr(line_dedup, "HASHES_PER_TASK", 50)
    found = line_dedup.drop_shared_lines(docs, 2, broadcast_lines=2).select("doc_id", "text", "n_dropped").collect()
    assert set(map(tuple, found)) == expected and len(found) == 200


def test_only_lines_of_the_filter_travel(spark):
    lines = line_dedup.count_lines(docs_of(spark, [(1, "\n".join(f"in {i}" for i in range(2000)))]))
    words = line_dedup.line_filter(lines, 2000)
    held, others = ([line_dedup.line_hashes(f"{kind} {i}".encode())[0] for i in range(2000)] for kind in ("in", "out"))
    assert line_dedup.may_hold(words, *line_dedup._halves(held)).all()
    assert line_dedup.may_hold(words, *line_dedup._halves(others)).mean() < 0.05


def test_stages_keep_columns_named_like_their_own(spark, small_tables):
    names = ["_row", "_digest", "_rare", "_text", "_toxicity", "_n_lines", "_n_dropped"]
    docs = docs_of(spark, [(i, " ".join(f"w{i}x{j}" for j in range(30))) for i in range(4)])
    docs = docs.select("*", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names])
    for name, stage in corpus_pipeline.STAGES:
        rows = stage(spark, docs, small_tables).select("doc_id", *names).collect()
        assert len(rows) == 4 and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names), name
    rows = line_dedup.drop_shared_lines(docs.unionByName(docs), 2, broadcast_lines=1).collect()
    assert all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)


def test_hash_index_knows_its_keys_only():
    rng = np.random.default_rng(0)
    high, low = rng.integers(0, 2**64, (2, 5000), dtype=np.uint64)
    high[:50] = high[0]
    index = HashIndex.build(high, low, np.arange(1, 5001))
    assert (index.find(high, low) == np.arange(1, 5001)).all() and not index.find(low, high).any()
    assert not HashIndex.build(high[:0], low[:0], low[:0]).find(high, low).any()


def test_tokenizers_agree_on_random_text():
    rng = random.Random(1)
    pool = "aaabbbee  ' \n\t\x00\x1c\x85 ▁İΣσßé😀中<|endoftext|>12٣½'sAB_.,!"
    texts = ["".join(rng.choice(pool) for _ in range(rng.randint(0, 60))) for _ in range(2000)]
    texts += ["a<|startoftext|>b <|endoftext|", "ab" * 50, "membres " * 3, "a" * 3000, " ", "   a  b", " \n▁"]
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    counter = token_counts.word_token_counter(tokenizer_file("word_bpe_49k.json"))
    assert counter.count(texts) == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    pieces, codec = (f(tokenizer_file("piece_bpe_32k.model")) for f in (lambda p: SentencePieceProcessor(model_file=p), sentence_pieces.piece_codec))
    ids = codec.encode(texts)
    expected = pieces.encode(texts, add_bos=True, add_eos=True)
    assert [i.tolist() for i in ids] == expected
    assert [codec.decode(i) for i in ids] == pieces.decode(expected)


def test_near_words_are_found_in_any_order(spark):
    docs = docs_of(spark, [(1, "x delta y gamma beta z alpha"), (2, "alpha beta gamma delta"), (3, "alpha " + "y " * 30 + "beta gamma delta")])
    found = passage_index.find_passages(docs, benchmark(spark, "Alpha beta, gamma delta"), near_span=8).orderBy("doc_id").collect()
    assert [(r["items"], r.near_items, r.n_hit) for r in found] == [([], ["0"], 0), (["0"], [], 4), ([], [], 0)]


def test_near_passages_do_not_depend_on_the_documents_beside_them(spark):
    passage = "one two three four five six seven eight nine ten"
    # Made-up copies with one, two and three words replaced, and texts that hold the replaced words.
    copies = [passage.replace("four", "x"), passage.replace("four", "x").replace("nine", "y"), passage.replace("one two three", "x y z")]
    docs = docs_of(spark, [*enumerate(copies), *[(i, "four nine " * (i % 5)) for i in range(3, 40)]])
    for parts in (1, 8, 40):
        found = passage_index.find_passages(docs.repartition(parts), benchmark(spark, passage), near_span=20).where("size(near_items) > 0")
        assert sorted((r.doc_id, r.n_hit) for r in found.collect()) == [(0, 0), (1, 0)]


def test_crowded_cells_are_linked_without_all_pairs(spark):
    # A chain in which each value differs by one or two bits from the next, and a star around zero.
    chain = [(7 << 60) | ((1 << i) - 1) for i in range(0, 40, 2)]
    star = [0, *(1 << i for i in range(60))]
    values = spark.createDataFrame([(v,) for v in {*chain, *star}], "fingerprint bigint")
    for crowded in (2, 1000):
        links = simhash.close_pairs(values, 2, crowded)
        assert links.where("bit_count(a ^ b) > 2").count() == 0
        roots = {r.node: r.root for r in connected_components(links).collect()}
        assert {roots.get(v, v) for v in star} == {0}
        assert {roots.get(v, v) for v in chain} == {min(chain)}
    one_bit = simhash.close_pairs(values, 1, 2)
    assert one_bit.where("bit_count(a ^ b) <> 1").count() == 0
    roots = {r.node: r.root for r in connected_components(one_bit).collect()}
    assert {roots.get(v, v) for v in star} == {0} and len({roots.get(v, v) for v in chain}) == len(chain)


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(2)
    texts = [" ".join(word(rng) for _ in range(80)) for _ in range(5)]
    docs = docs_of(spark, [(i % 7, texts[i % 5]) for i in range(70)])
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(r.text for r in kept.collect()) == sorted(texts) and kept.dtypes == docs.dtypes


def test_growing_moves_documents_into_the_new_shard_only(spark, scratch):
    ids = spark.range(20_000)
    for shards in (1, 7, 100):
        both = ids.select(sharding.jump_shard(F.col("id"), shards).alias("a"), sharding.jump_shard(F.col("id"), shards + 1).alias("b"))
        assert both.where("a <> b and b <> " + str(shards)).count() == 0
        sizes = [r["count"] for r in both.groupBy("b").count().collect()]
        assert len(sizes) == shards + 1 and max(sizes) < 1.5 * 20_000 / (shards + 1)
    docs = docs_of(spark, [(i, f"t{i}") for i in range(50)]).drop("shard")
    sharding.write_shards(docs, scratch + "/shards", 4)
    back = spark.read.parquet(scratch + "/shards")
    assert back.count() == 50 and back.where(F.col("shard") != sharding.jump_shard(F.col("doc_id"), 4)).count() == 0
