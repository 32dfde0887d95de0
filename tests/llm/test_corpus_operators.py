"""Operators against brute-force versions and round trips, on odd rows."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickvault.llm import attribution, contamination, exact_copies, near_copies, packing, pages, personal_data, token_files
from tickvault.llm.components import connected_components
from tickvault.llm.staging import for_workers
from tickvault.llm.tokens import tokenizer_path
from tickvault.sources.workspace import folder_bytes, new_run_folder, shared_folder

WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"


def plain_encoder(name):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = name == BYTES  # spans treat names of control tokens as text
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(found, size):
    return {tuple(found[k : k + size]) for k in range(max(1, len(found) - size + 1))} if found else set()


def test_exact_copies(documents, no_documents):
    rows = documents.collect()
    same = defaultdict(list)
    for r in rows:
        same[re.sub("[ \t-\r]+", " ", r.text or "")].append(r.doc_id)
    want = Counter()
    for text, ids in same.items():
        keep = min((i for i in ids if i is not None), default=None)
        for i in ids:
            want[i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_copies.exact_copies(documents).collect())) == want
    left = exact_copies.without_copies(documents)
    assert left.columns == documents.columns
    assert Counter(re.sub("[ \t-\r]+", " ", r.text or "") for r in left.collect()) == Counter(same.keys())
    assert exact_copies.exact_copies(no_documents).count() == exact_copies.without_copies(no_documents).count() == 0


@pytest.mark.parametrize("slice_bits", [0, 1, 5])
def test_quotient_filters_merge_without_loss(slice_bits):
    values = np.random.default_rng(1).integers(0, 1 << 64, 5000, np.uint64)
    values = np.concatenate([values, values[:700], values[:3], np.array([0, (1 << 64) - 1] * 2, np.uint64)])
    of_slice = defaultdict(list)
    for part in np.array_split(values, 7):
        for own in exact_copies.filters_of(part, slice_bits):
            of_slice[own.slice].append(own)
    found = {}
    for filters in of_slice.values():
        keys, counts = exact_copies.merged(filters, slice_bits)
        assert (keys[1:] > keys[:-1]).all()
        found |= dict(zip(keys.tolist(), counts.tolist()))
    assert len(of_slice) == 1 << slice_bits and found == Counter(values.tolist())


def test_a_quotient_filter_is_smaller_than_its_fingerprints():
    values = np.random.default_rng(2).integers(0, 1 << 64, 100_000, np.uint64)
    (own,) = exact_copies.filters_of(values, 0)
    assert len(own.marks) + len(own.remainders) + len(own.repeats) < 0.8 * values.nbytes


@pytest.mark.parametrize("by_bit", [False, True])
def test_token_files_round_trip(spark, documents, no_documents, by_bit):
    encode, path = plain_encoder(WORDS), new_run_folder(spark, "tokens")
    token_files.write_token_files(documents, path, tokenizer_path(WORDS), end_id=2, by_bit=by_bit)
    got = token_files.read_token_files(spark, path).collect()
    ids = {(r.doc_id, r.text): np.array([*encode(r.text).ids, 2], "<u4") for r in documents.collect()}
    want = Counter((r.doc_id, len(a), zlib.crc32(a)) for r in documents.collect() for a in [ids[r.doc_id, r.text]])
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == want
    got.sort(key=lambda r: r.start)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    assert [r.doc_id for r in got if r.doc_id is not None] == sorted(r.doc_id for r in got if r.doc_id is not None)
    empty = new_run_folder(spark, "tokens")
    token_files.write_token_files(no_documents, empty, tokenizer_path(WORDS), end_id=2)
    assert token_files.read_token_files(spark, empty).count() == 0


@pytest.mark.parametrize("n_ids", [1, 7, 8, 65536])
@pytest.mark.parametrize("by_bit", [False, True])
def test_planes(n_ids, by_bit):
    ids = np.random.default_rng(2).integers(0, 1 << 32, n_ids, np.uint64).astype("<u4")
    assert (token_files.from_planes(token_files.to_planes(ids, by_bit), n_ids) == ids).all()


def test_packing(documents, no_documents):
    encode, capacity = plain_encoder(WORDS), 64
    packed = packing.pack_documents(documents, tokenizer_path(WORDS), capacity=capacity)
    rows, at = packed.collect(), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) // 4 <= capacity and r.start == r.piece * capacity
        at[r.sequence_id].append((r.offset, r.length))
    for places in at.values():
        places.sort()
        assert [o for o, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]] and sum(n for _, n in places) <= capacity
    want = Counter(np.array([*encode(r.text).ids, 0], "<u4").tobytes() for r in documents.collect())
    texts = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.piece):
        texts[r.doc_id].append(r.ids)
    assert {b"".join(p) for i, p in texts.items() if i not in (3, None)} <= set(want)
    assert sum(r.length for r in rows) == sum(len(ids) // 4 * n for ids, n in want.items())
    assert packing.sequences(packed).count() == len(at)
    assert packing.pack_documents(no_documents, tokenizer_path(WORDS)).count() == 0


def test_packing_takes_texts_in_small_batches(spark, monkeypatch):
    def batch_sizes(docs, *_):
        def measured(batches):
            for batch in batches:
                yield pd.DataFrame({"doc_id": [0], "piece": [0], "start": [int(batch["text"].str.len().sum())], "length": [1], "ids": [b""]})

        return docs.mapInPandas(measured, packing.PIECE_SCHEMA)

    monkeypatch.setattr(packing, "token_pieces", batch_sizes)
    texts = spark.range(0, 2000, numPartitions=1).selectExpr("id AS doc_id", "repeat('word ', 2000) AS text")
    sizes = [r["start"] for r in packing.pack_documents(texts, "").collect()]
    assert sum(sizes) == 20_000_000 and max(sizes) < 2_000_000



def test_two_pieces_replace_the_smallest():
    plan = packing.plan({60: 1, 30: 1, 20: 1, 19: 1}, 100)
    first = plan[plan["sequence"] == 0]
    assert sorted(first["length"]) == [19, 20, 60] or sum(first["length"]) >= 99


@pytest.mark.parametrize("rule", attribution.RULES)
def test_line_tokens_add_up(documents, no_documents, rule):
    encode = plain_encoder(BYTES)
    got = attribution.section_tokens(documents, tokenizer_path(BYTES), rule).collect()
    total, lines = Counter(), defaultdict(dict)
    for r in got:
        total[r.doc_id] += r.n_tokens
        lines[r.doc_id][r.section] = r
    for r in documents.where("doc_id IS NOT NULL AND doc_id <> 3").collect():
        spans = encode(r.text).offsets
        assert total[r.doc_id] == len(spans)
        if rule == "first":
            for line in lines[r.doc_id].values():
                assert line.n_tokens == sum(line.start <= a < line.end for a, _ in spans)
    assert attribution.section_tokens(no_documents, tokenizer_path(BYTES)).count() == 0


def test_crossing_tokens_follow_the_rule():
    spans, starts = np.array([[0, 2], [2, 7], [7, 9]]), np.array([0, 3, 8])
    assert attribution.owners(spans, starts, "first").tolist() == [0, 0, 1]
    assert attribution.owners(spans, starts, "most").tolist() == [0, 1, 1]


def test_fields_share_one_encoding(spark):
    table = for_workers(spark.createDataFrame([(1, "a title", None, "its text")], "doc_id long, title string, note string, body string"))
    fields = attribution.joined_fields(table, "doc_id", ["title", "note", "body"])
    assert fields.first().text == "a title\n\nits text" and fields.first().starts == [0, 8, 9]
    assert [r.end for r in attribution.section_tokens(fields, tokenizer_path(BYTES)).orderBy("section").collect()] == [8, 9, 17]


def near_groups(texts, size, percent):
    """Smallest reachable id by comparing every pair."""
    sets, group = {i: shingles(words(t), size) for i, t in texts.items()}, {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = {k: min(a, b) if g in (a, b) else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize("size", [2, 5])
def test_near_copies_match_all_pairs(spark, documents, no_documents, size, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_ROWS", 20)  # a group of 60 is then cut into blocks
    monkeypatch.setattr(near_copies, "SMALL_NODE", 16)
    rng, vocabulary = np.random.default_rng(5), [f"v{k}" for k in range(400)]
    original = list(rng.choice(vocabulary, 120))
    texts = {r.doc_id: r.text for r in documents.where("doc_id IS NOT NULL").collect()}
    for k in range(100, 160):
        copy = original.copy()
        for place in rng.integers(0, 120, rng.integers(0, 5 if size == 2 else 3)):
            copy[place] = f"new{k}"
        texts[k] = " ".join(copy)
    texts |= {k: " ".join(rng.choice(vocabulary, 50)) for k in range(200, 230)}
    table = for_workers(spark.createDataFrame([*texts.items(), (None, "no id")], "doc_id long, text string"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(table, size).collect()}
    assert got.pop(None) == (1, None)
    assert got == near_groups(texts, size, 80)
    assert near_copies.near_copies(no_documents).count() == 0


def test_near_copies_in_a_large_family_with_a_shared_passage(spark):
    """Made-up texts: all share a passage and are about 0.65 alike, and each has one real near copy."""
    rng, passage = np.random.default_rng(11), " ".join(f"p{k}" for k in range(160))
    texts = {}
    for k in range(2000):
        own = [f"x{n}" for n in rng.integers(0, 1 << 40, 42)]
        texts[k] = f"{passage} {' '.join(own)}"
        texts[10_000 + k] = f"{passage} {' '.join(own[:-12])} " + " ".join(f"y{n}" for n in rng.integers(0, 1 << 40, 12))
    table = for_workers(spark.createDataFrame([*texts.items()], "doc_id long, text string"))
    got = {r.doc_id: r.component_id for r in near_copies.near_copies(table).collect()}
    assert got == {k: k % 10_000 for k in texts}


def test_near_copies_that_never_part_take_few_steps(spark, monkeypatch):
    """Made-up texts: 100 copies with one other word each agree in most positions, so no branching parts them."""
    tables, write = [], near_copies.staged
    monkeypatch.setattr(near_copies, "staged", lambda df, label, *by: tables.append(label) or write(df, label, *by))
    words = [f"w{k}" for k in range(200)]
    texts = [(k, " ".join([*words[:k], f"own{k}", *words[k + 1 :]])) for k in range(100)]
    table = for_workers(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.component_id for r in near_copies.near_copies(table, 2).collect()} == {0}
    assert tables.count("path-nodes") == 2


def test_components_of_a_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(900, k) for k in range(500, 560)] + [(7, 7)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(1, 41)} | {k: 500 for k in [*range(501, 560), 900]}


def test_contamination_matches_all_pairs(spark, documents, no_documents):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    items = [(1, passage), (2, passage), (3, "one"), (4, None), (5, "!!!"), (None, "the same few words here again"), (1, passage)]
    table = spark.createDataFrame(items, "item_id long, text string")
    more = [(50, f"Before, {passage.upper()}! After.", None), (51, passage[:40], None), (52, passage.replace("beta", "b"), None)]
    docs = documents.select("doc_id", "text", "kept").union(spark.createDataFrame(more, "doc_id long, text string, kept boolean"))

    def known(text):
        return shingles(re.findall(r"[^\W_]+", (text or "").lower()), 5)

    want = set()
    for d in docs.collect():
        for item, text in items:
            if known(text) and 100 * len(known(text) & known(d.text)) >= 80 * len(known(text)):
                want.add((d.doc_id, item))
    got = contamination.contaminated(docs, table).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want) and (50, 1) in want
    assert contamination.contaminated(no_documents, table).count() == contamination.contaminated(docs, table.where("false")).count() == 0


def test_contamination_when_a_document_lacks_the_smallest_hashes(spark):
    """A made-up document with 80% of an item, without the runs that have its smallest hashes."""
    item = [f"q{k}" for k in range(64)]
    runs = [(k, *item[k : k + 5]) for k in range(60)]
    hashed = spark.createDataFrame(runs, "k int, a string, b string, c string, d string, e string")
    smallest = {r.k for r in hashed.orderBy(F.xxhash64("a", "b", "c", "d", "e")).limit(10).collect()}
    lacking = smallest | set(sorted(set(range(60)) - smallest)[:2])
    parts = [" ".join(item[k : k + 5]) for k in range(60) if k not in lacking]
    docs = spark.createDataFrame([(1, " | ".join(f"{part} z{k}" for k, part in enumerate(parts)))], "doc_id long, text string")
    found = contamination.contaminated(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert [(r.n_shingles, r.n_shared) for r in found] == [(60, 48)]


def test_contamination_with_an_opening_phrase_that_all_items_share(spark):
    opening = "choose the best answer to the following question"
    items = [(k, f"{opening} " + " ".join(f"q{k}w{j}" for j in range(12))) for k in range(2000)]
    texts = [(1, opening + " of the day"), (2, "before " + items[7][1] + " after"), (3, None), (4, items[1999][1].upper())]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = contamination.contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(2, 7), (4, 1999)]


def test_personal_data_in_a_very_long_text(spark):
    # Made-up numbers and addresses, far more than one group of parts holds.
    parts = [f"+1 555 01{k % 10} {k:04} and a{k}@b.example, 555-010-{k:04}; {k}" for k in range(9000)]
    text = "\n".join(parts)
    (found,) = personal_data.personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    mails = [(m.start(), m.end()) for m in re.finditer(r"a[0-9]+@b\.example", text)]
    assert [(s.start, s.end) for s in found.base if s.kind == "email"] == mails
    phones = [(m.start(), m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)]
    assert [(s.start, s.end) for s in found.base if s.kind == "phone"] == phones


def test_personal_data_matches_plain_patterns(spark, no_documents):
    # All numbers and addresses are made up for this test.
    texts = [
        None, "", "mail ann.lee@mail.example.com. or a@b, x_@c.d_e@f.g", "10.0.0.1 1.2.3.4.5.6.7.8 300.1.1.1 001.002.003.255",
        "card 4111 1111 1111 1111, 4111-1111-1111-1112 and 378282246310005", "call +1 (555) 010-9999 ext or +12 or +44 20 7946 0958 12345678",
        "é\U0001f600 x@y.z \x01 5.6.7.8", 'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" end', "7" * 5000 + " " + "a" * 5000,
    ]  # fmt: one text per kind, then odd characters and long runs
    table = spark.createDataFrame(enumerate(texts), "doc_id long, text string")

    def luhn(number):
        return sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(number))) % 10 == 0

    def digits(body):
        return re.sub("[^0-9]", "", body)

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda b: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda b: all(int(p) <= 255 for p in b.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda b: 14 <= len(digits(b)) <= 19 and luhn(digits(b))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda b: 10 <= len(digits(b)) <= 15),
    ]
    for r in personal_data.personal_data(table).collect():
        found = [(m.start(), k, m.end(), kind) for k, (kind, p, fits) in enumerate(rules) for m in re.finditer(p, texts[r.doc_id] or "") if fits(m[0])]
        assert [tuple(s) for s in r.base] == sorted(found)
        assert {tuple(s) for s in r.base} <= {tuple(s) for s in r.spans}
        assert r.doc_id != 7 or [s.kind for s in r.spans] == ["secret"]
    assert personal_data.personal_data(no_documents).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>No</title><script>var t="</p>";</script></head><body><header>Site</header>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>{body}
<aside>More</aside><form><p>Your name</p></form><footer>&copy; host</footer>"""


def test_page_markup():
    article = '<article><h1>Title &amp; more</h1><p>First<br>line &lt;b&gt;<p class="advert">Buy<p>Second <b>bold</b>\n text</p><section id="comments"><p>Nice!</p></section></article>'
    assert pages.page_blocks(PAGE.format(body=article))[0] == ["Title & more", "First line <b>", "Second bold text"]
    assert pages.page_blocks(PAGE.format(body="<div><p>Only text</div>"))[0] == ["Only text"]
    for odd in (None, "", "<", "<p", "a < b", "<!-- open", '<a href="x', "<script>never closed"):
        pages.page_blocks(odd)


@pytest.mark.parametrize("name", ["no-sidebar", "content-sidebar-wrap", "search-page", "category-social"])
def test_a_wrapper_does_not_take_its_article_along(name):
    inside = '<nav>menu</nav><article><p>Main text.</p><div class="share">no</div></article><div class="sidebar">side</div>'
    assert pages.page_blocks(f'<body><div class="{name}">{inside}</div></body>')[0] == ["Main text."]
    both = '<article>One</article><div class="related"><article>teaser</article></div>'
    assert pages.page_blocks(both)[0] == ["One"]
    assert pages.page_blocks("<main><h1>Title</h1><article>super<wbr>man</article></main><p>x</p>")[0] == ["Title", "superman"]


def test_templates_of_a_large_host_count_over_all_its_pages(spark, monkeypatch):
    monkeypatch.setattr(pages, "PAGES_TOGETHER", 8)  # 400 pages are then compared in 50 parts
    slogan, rare = "the finest shop in town since nineteen hundred and ten", "two pages alone quote this line of nine words"
    own = {k: f"own text {k} " + " ".join([f"w{k}"] * 9) for k in range(400)}
    extra = {k: slogan if k % 20 == 0 else rare if k in (1, 2) else "" for k in own}
    copied = "only copied pages with these many words in them"  # equal pages count as one
    rows = [(k, f"https://shop.example.com/{k}", f"<div>{extra[k]}</div><div>{own[k]}</div>") for k in own]
    rows += [(k, f"https://shop.example.com/{k}", f"<div>{copied}</div>") for k in range(400, 440)]
    table = for_workers(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r.page_id: r.text for r in pages.main_texts(table).collect()}
    want = {k: f"{rare}\n\n{text}" if k in (1, 2) else text for k, text in own.items()}
    assert got == want | {k: copied for k in range(400, 440)}


def test_main_texts_store_little_beside_the_pages(spark):
    """Made-up articles of a large host: what is stored on the way stays far below their text."""
    words = F.transform(F.sequence(F.lit(1), F.lit(200)), lambda k: F.sha2(F.concat_ws("-", "id", k).cast("binary"), 256))
    text = F.concat(F.lit("<article><p>"), F.array_join(words, " "), F.lit("</p></article>"))
    table = for_workers(spark.range(600).select(F.col("id").alias("page_id"), F.lit("https://news.example.com/").alias("url"), "id", text.alias("html")))
    before = folder_bytes(spark, shared_folder(spark))
    found = pages.main_texts(table.drop("id"))
    assert folder_bytes(spark, shared_folder(spark)) - before < 600 * 200 * 64 // 10
    assert found.agg(F.sum(F.length("text"))).first()[0] == 600 * (200 * 65 - 1)


def test_repeated_runs_go_and_unique_text_stays(spark):
    slogan = "the finest shop in town since nineteen hundred and ten"
    rows = [(k, f"https://Shop.example.com/{k}", PAGE.format(body=f"<div>{slogan}</div><div>own text {k} " + f"w{k} " * 9 + "</div>")) for k in range(9)]
    rows += [(20, "https://shop.example.com/20", PAGE.format(body=f"<article><p>{slogan}</p></article>")), (21, None, None), (21, None, None)]
    table = for_workers(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = [(r.page_id, r.text) for r in pages.main_texts(table).orderBy("page_id").collect()]
    assert got == [(k, f"own text {k} " + " ".join([f"w{k}"] * 9)) for k in range(9)] + [(20, slogan), (21, ""), (21, "")]
    assert pages.main_texts(table.where("false")).count() == 0
