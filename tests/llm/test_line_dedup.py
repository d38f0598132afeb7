from collections import defaultdict

from verbaspark.llm.line_dedup import remove_boilerplate


def plain(rows: list, min_sites: int) -> list:
    """Remove lines on many sites by scanning all rows; the smallest (id, place) of a line stays."""
    sites, first = defaultdict(set), {}
    for doc_id, text, site in rows:
        for place, line in enumerate((text or "").split("\n")):
            if key := line.strip(" \t\r\x0b\x0c"):
                sites[key] |= {site} - {None}
                first[key] = min(first.get(key, (doc_id, place)), (doc_id, place))
    out = []
    for doc_id, text, _ in rows:
        keep = [line for place, line in enumerate((text or "").split("\n"))
                if len(sites[line.strip(" \t\r\x0b\x0c")]) < min_sites or first[line.strip(" \t\r\x0b\x0c")] == (doc_id, place)]
        out.append((doc_id, None if text is None else "\n".join(keep)))
    return sorted(out)


def test_matches_plain_counting_around_the_threshold(spark):
    rows = [(i, f"own {i}\n banner\nfooter {i % 3}\n\nshared {i % 5}\nbanner", f"s{i % 12}" if i % 7 else None) for i in range(60)]
    rows += [(100, None, "s1"), (101, "", "s2"), (102, "banner", "s3")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for min_sites in (2, 4, 10, 11, 12, 13):
        assert sorted((r.doc_id, r.text) for r in remove_boilerplate(docs, min_sites).collect()) == plain(rows, min_sites), min_sites


def test_odd_rows_keep_their_columns(spark, odd_documents):
    got = remove_boilerplate(odd_documents)
    assert got.columns == [*odd_documents.columns, "n_removed"]
    assert sorted(map(str, got.drop("n_removed").collect())) == sorted(map(str, odd_documents.collect()))
    assert remove_boilerplate(odd_documents.limit(0)).collect() == []
