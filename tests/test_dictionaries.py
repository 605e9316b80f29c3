from siptally.operators.dictionaries import build_dictionary_cube
from siptally.sources.tables import SCHEMAS, create_local_table
from tests.helpers import assert_rows, make_post, make_posts_df


def test_many_dictionaries_are_counted_independently(spark):
    dict_ids = range(150)
    entries = [(f"d{n}", "en", "c", f"w{n}") for n in dict_ids]
    duplicate_posts = [make_post(1, "w0 w0 w64 w149")] * 3
    posts_df = make_posts_df(
        spark,
        [
            *duplicate_posts,
            make_post(2, "w64 w7"),
            make_post(3, None),
            make_post(4, "w0", "es"),
        ],
    )

    mention_counts = {0: 6, 7: 1, 64: 4, 149: 3}
    matched_row_counts = {0: 3, 7: 1, 64: 4, 149: 3}
    expected = [(f"d{n}", "en", "c", count) for n, count in mention_counts.items()]
    expected += [
        (f"d{n}", "en", None, 5 - matched_row_counts.get(n, 0)) for n in dict_ids
    ]
    cube_df = build_dictionary_cube(
        posts_df, create_local_table(spark, entries, SCHEMAS["custom_terms"])
    )
    assert_rows(cube_df, expected)
