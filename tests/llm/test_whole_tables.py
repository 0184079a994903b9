"""Every job on the stored tables against a plain computation of the same result."""

import hashlib
import html
import itertools
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedstar.llm import jobs

WORD = re.compile("[^\x20\x09-\x0d]+")
TERM = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower_ascii(text):
    return text.encode().lower().decode()


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def documents(spark, tables):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def ordered(expected):
    return sorted(expected, key=repr)


def test_page_text_is_the_article(spark, tables):
    def article(page):
        found = re.search("<article>(.*?)</article>", page or "", re.S)
        blocks = re.split("</?(?:h1|p)>", found[1]) if found else []
        texts = (re.sub("[ \t-\r]+", " ", html.unescape(re.sub("<[^>]*>", "", b))).strip(" ") for b in blocks)
        return "\n".join(t for t in texts if t)

    pages = spark.read.parquet(f"{tables}/pages.parquet").collect()
    expected = [(p.page_id, p.url, article(p.html), len(article(p.html))) for p in pages]
    assert rows(jobs.page_texts(spark, tables), "page_id", "url", "text", "n_chars") == ordered(expected)


def test_url_rules_and_verdicts(spark, tables):
    def parts(url):
        rest = (url or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        return host.lower(), re.match("[^?#]*", rest[len(host):])[0]

    def rule(host, path):
        fits = [r for _, r in jobs.URL_RULES if ("." + host).endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
        return max(fits, key=len, default=None)

    pages = spark.read.parquet(f"{tables}/pages.parquet").collect()
    found = jobs.url_verdicts(spark, tables).collect()
    expected = [(p.page_id, *parts(p.url), rule(*parts(p.url))) for p in pages]
    assert ordered((r.page_id, r.host, r.path, r.rule) for r in found) == ordered(expected)
    verdicts = {r: v for v, r in jobs.URL_RULES}
    assert all(r.verdict == verdicts[r.rule] if r.rule else r.verdict in ("allow", "block") for r in found)


def test_quality_measures(spark, tables, documents):
    def measures(text):
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        n = len(words)
        failed = n < 50 or 100 * len(repeated) > 50 * n
        return n, sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed

    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = jobs.document_quality(spark, tables)
    assert rows(found, *columns) == ordered((d, *measures(t)) for d, t in documents)
    assert found.where("base_failed and kept").count() == 0


def test_shared_lines(spark, tables, documents):
    keys = lambda text: [lower_ascii(line.strip(" \t\n\r\x0b\x0c")) for line in text.split("\n")]
    counts = Counter(k for _, t in documents for k in set(keys(t)))
    expected = []
    for doc, text in documents:
        lines = text.split("\n")
        kept = [line for line, k in zip(lines, keys(text)) if not k or counts[k] < 10]
        expected.append((doc, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    assert rows(jobs.shared_line_removal(spark, tables), "doc_id", "n_lines", "n_dropped", "kept_sha256") == ordered(expected)


def test_token_counts(spark, tables, documents):
    library = Tokenizer.from_file(jobs.tokenizer_file("word_bpe_49k.json"))
    tokens = [len(e.ids) for e in library.encode_batch([t for _, t in documents], add_special_tokens=False)]
    expected = [(d, len(t.encode()), n, n > 2048) for (d, t), n in zip(documents, tokens)]
    assert rows(jobs.token_counts(spark, tables), "doc_id", "n_bytes", "n_tokens", "over_limit") == ordered(expected)


def test_piece_round_trip(spark, tables, documents):
    library = SentencePieceProcessor(model_file=jobs.tokenizer_file("piece_bpe_32k.model"))
    expected = []
    for doc, text in documents:
        ids = library.encode(text, add_bos=True, add_eos=True)
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        expected.append((doc, len(ids), sha(packed), sha(library.decode(ids))))
    assert rows(jobs.piece_round_trip(spark, tables), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == ordered(expected)


def test_benchmark_passages(spark, tables, documents):
    windows = defaultdict(set)
    for item in spark.read.parquet(f"{tables}/benchmark.parquet").collect():
        words = TERM.findall(lower_ascii(item.text or ""))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(str(item.item_id))
    sizes = {len(w) for w in windows}
    expected = []
    for doc, text in documents:
        words, hit, items = TERM.findall(lower_ascii(text)), set(), set()
        for size, i in itertools.product(sizes, range(len(words))):
            if found := windows.get(tuple(words[i : i + size])) if i + size <= len(words) else None:
                hit.update(range(i, i + size))
                items |= found
        expected.append((doc, len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)))
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert rows(jobs.contaminated_documents(spark, tables), *columns) == ordered(expected)


def test_shards(spark, tables, documents):
    found = jobs.document_shards(spark, tables).collect()
    expected = [(d, len(t.encode()) + 1, zlib.crc32(t.encode())) for d, t in documents]
    assert ordered((r.doc_id, r.size, r.text_crc32) for r in found) == ordered(expected)
    assert {r.law for r in found} == {"key"}
    assert all(r.grown_shard in (r.shard, jobs.SHARDS) for r in found)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(jobs.SHARDS))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({(r.doc_id, r.shard) for r in found}) == len({r.doc_id for r in found})


def simhash(text):
    words = WORD.findall(lower_ascii(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, tables, documents):
    prints = [simhash(t) for _, t in documents]
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a, b in itertools.combinations(parent, 2):
        if (a ^ b).bit_count() <= 2:
            parent[root(a)] = root(b)
    first = {}
    for (doc, _), p in zip(documents, prints):
        first[root(p)] = min((d for d in (first.get(root(p)), doc) if d is not None), default=None)
    expected = [(d, f"{p:016x}", first[root(p)]) for (d, _), p in zip(documents, prints)]
    assert rows(jobs.near_duplicates(spark, tables), "doc_id", "fingerprint", "component_id") == ordered(expected)


def test_held_out_toxicity(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = jobs.toxicity_scores(spark, tables).join(labels, "doc_id").where("held_out").collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scored)
    toxic, ordinary = ([r.score for r in scored if r.toxic == label] for label in (1, 0))
    wins = sum((a > b) + (a == b) / 2 for a in toxic for b in ordinary)
    assert wins > 0.9 * len(toxic) * len(ordinary)
    assert sum(s >= 0.3 for s in ordinary) < 0.03 * len(ordinary)
