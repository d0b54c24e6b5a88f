import re

from lakeshore.llm.surrogates import replace_personal_data


def test_surrogates_keep_kind_and_identity(spark):
    # All personal data here is made up for the test.
    rows = [(1, "Mail jo.doe@mail.org or JO.DOE@mail.org, call +1 (743) 555-3824."), (2, "743-555-3824 from 70.23.22.57"),
            (3, "Mrs. Ada Stone met Herr Braun; card 4785 3805 9239 1139"), (4, None), (5, ""), (5, ""),
            (6, "Госпожа Иванова"), (7, "nothing, 12 345 or 2024-01-02, a@b"), (8, "x" * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = {r.doc_id: r for r in replace_personal_data(docs, "k").collect()}
    first = re.fullmatch(r"Mail (\S+@example\.org) or (\S+), call \+1 \((\d{3})\) (\d{3})-(\d{4})\.", found[1].text)
    assert first[1] == first[2] and found[1].n_entities == 3
    assert found[2].text.startswith("-".join(first.group(3, 4, 5))) and "70.23.22.57" not in found[2].text
    assert re.fullmatch(r"Mrs\. (Anna|Clara|Elena|Irina|Julia|Laura|Maria|Nina) \w+ met Herr \w+; card (\d{4} ?){4}",
                        found[3].text) and "Stone" not in found[3].text and "4785" not in found[3].text
    assert found[4].text is None and found[5].text == "" and found[4].n_entities == 0
    assert re.fullmatch("Госпожа [А-Яа-я]+", found[6].text) and "Иванова" not in found[6].text
    assert found[7].text == rows[7][1] and found[8].text == rows[8][1]


def test_no_two_entities_share_a_surrogate(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "concat('10.0.', id div 250, '.', id % 250) as text").unionByName(
        spark.range(3000).selectExpr("id as doc_id", "concat(lpad(id, 3, '0'), '-11-', lpad(id, 4, '0')) as text").where("id < 1000"))
    texts = [r.text for r in replace_personal_data(docs, "k").collect()]
    assert len(texts) == len(set(texts)) == 4000


def test_numbers_differ_in_any_digit(spark):
    # Made-up numbers: each pair has its last ten digits in common.
    pairs = ["4785 3805 9239 1139", "5111 2205 9239 1139", "DE12 5001 0517 5407 3249 31", "DE98 7002 0517 5407 3249 31",
             "+86 138 1234 5678", "+86 238 1234 5678"]
    docs = spark.createDataFrame(list(enumerate(pairs)), "doc_id int, text string")
    ends = [r.text.replace(" ", "")[-10:] for r in replace_personal_data(docs, "k").orderBy("doc_id").collect()]
    assert len(set(ends)) == len(pairs)
