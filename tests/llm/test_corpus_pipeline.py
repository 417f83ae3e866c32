import corpus_pipeline


def test_documents_over_80_percent_alike_are_one(spark):
    # Made up for the test: of 96 shingles each, the second text shares 86 with the first, 81 % of both together.
    first = [f"w{i}" for i in range(100)]
    near, far = first[:90] + [f"x{i}" for i in range(10)], first[:80] + [f"y{i}" for i in range(20)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([first, near, far])], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.one_of_each(spark, docs, "").collect()} == {0, 2}


#: Names of columns that the stages' operators add.
CLASHING = "score string, lang_pred string, kept string, n_bytes string, n_removed string, n_spans string, items string, longest string"


def with_clashes(spark, rows):
    names = [c.split()[0] for c in CLASHING.split(", ")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return frame.selectExpr("*", *[f"'{name}' as {name}" for name in names])


def test_stages_keep_columns_with_any_name(spark, small):
    words = {lang: [f"{lang}{a}{b}" for a in "abcdefgh" for b in "klmnopq"] for lang in ("en", "de")}
    rows = [(i, " ".join(words[lang][i % 7 :: 2] + [chr(97 + i % 26) * 5]), lang) for i, lang in enumerate(["en", "de"] * 40)]
    rows += [(90, None, None), (91, "", "en"), (92, "12 34", None)]
    docs = with_clashes(spark, rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, small)
        assert out.columns == docs.columns, name
        assert all(r.score == "score" and r.kept == "kept" and r["items"] == "items" for r in out.collect()), name


def test_language_stage_drops_what_has_none(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    odd = docs.limit(1).selectExpr("-1L as doc_id", "'12 + 34 = 46' as text", "lang", "source", "n_chars")
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs.union(odd), small).select("doc_id").collect()}
    assert -1 not in kept and len(kept) > 0.95 * docs.count()


def test_repeated_passages_leave_whole_characters(spark):
    shared = "é" * 300
    docs = spark.createDataFrame([(1, "�a" + shared + "b�", 304), (2, shared, 300), (3, "own", 3), (4, None, None)], "doc_id long, text string, n_chars long")
    rows = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    assert rows == {1: ("�ab�", 4), 3: ("own", 3), 4: (None, None)}


def test_repeated_passages_are_cut_once(spark, capsys):
    docs = spark.createDataFrame([(1, "own", 3)], "doc_id long, text string, n_chars long")
    corpus_pipeline.without_repeats(spark, docs, "").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_contaminated_documents_go(spark, small):
    item = spark.read.parquet(f"{small}/benchmark.parquet").first().text
    docs = spark.createDataFrame([(1, f"before {item} after"), (2, "clean"), (3, None)], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.not_in_benchmark(spark, docs, small).collect()} == {2, 3}


def test_the_whole_pipeline(spark, small):
    rows = corpus_pipeline.run(spark, small).collect()
    docs = spark.read.parquet(f"{small}/documents.parquet").count()
    assert 0 < len({r.doc_id for r in rows}) <= docs
    seen = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == seen.get(r.doc_id, 0) and len(r.ids) == 4 * r.length
        seen[r.doc_id] = r.start + r.length
    assert all(seen[r.doc_id] == r.doc_tokens for r in rows)
