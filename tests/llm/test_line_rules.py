from pyspark.sql.functions import upper

from halfstar.llm.line_rules import clean_lines
from tests.llm.texts import collect_by_doc_id, make_documents_df, generate_text

BODY = generate_text(1, 200)
# Synthetic web page lines, each mapped to the rule it violates (None if it passes).
LINES = {
    "Home | News | About us | Contact": "navigation",
    "» Read more": "navigation",
    "This site uses cookies.": "boilerplate",
    "© 2024 Nobody. All Rights Reserved.": "boilerplate",
    "Posted in general": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "some### words$$$ in%%% a&&& row.": "punctuation",
    "No.": None,
    'She said: "It costs $5 & is 10% off, which suits everybody here."': None,
    f"{generate_text(2, 60)} It has a privacy policy.": None,
    generate_text(3, 40).rstrip("."): None,
    "A line from another system.\r": None,
    "": None,
}


def test_each_rule_removes_only_matching_lines(spark):
    result = collect_by_doc_id(
        clean_lines(
            make_documents_df(
                spark,
                [(doc_id, f"{BODY}\n{line}") for doc_id, line in enumerate(LINES)],
            )
        )
    )
    for doc_id, (line, rule) in enumerate(LINES.items()):
        row = result[doc_id]
        failed_rules = [
            name
            for name in ("navigation", "boilerplate", "punctuation")
            if row[f"n_{name}_lines"]
        ]
        assert failed_rules == ([rule] if rule else []), line
        assert row.kept and row.kept_text == (BODY if rule else f"{BODY}\n{line}")


def test_rejects_documents_by_removed_fraction_or_quality_metrics(spark):
    noisy_text = generate_text(4, 120).replace(" ", "### ")
    texts = [
        BODY,
        f"{BODY}\n{noisy_text}",
        generate_text(5, 49),
        generate_text(5, 50),
        f"{generate_text(6, 40)} " * 2,
        "",
        None,
    ]
    result = collect_by_doc_id(
        clean_lines(make_documents_df(spark, list(enumerate(texts))))
    )
    assert [result[doc_id].base_failed for doc_id in range(7)] == [
        False,
        False,
        True,
        False,
        True,
        True,
        True,
    ]
    assert [result[doc_id].kept for doc_id in range(7)] == [
        True,
        False,
        False,
        True,
        False,
        False,
        False,
    ]
    assert result[1].lost_share == (len(noisy_text) + 1) / len(texts[1])
    assert (result[6].n_words, result[6].lost_share, result[6].kept_text) == (0, 0, "")


def test_supports_custom_rules(spark):
    rules = {"shouting": lambda line: line == upper(line)}
    row = clean_lines(
        make_documents_df(spark, [(1, f"LISTEN\n{BODY}\nHome")]), rules=rules
    ).first()
    assert (row.n_shouting_lines, row.kept_text) == (1, f"{BODY}\nHome")
