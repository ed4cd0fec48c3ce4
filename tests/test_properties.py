"""Property-based tests of comparison invariants on generated tables."""

from itertools import product

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows
from tieout import Mode, content_mismatches, summary
from tieout.operators.row_pairs import count_content_failures

fast_settings = settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)

nullable_floats = st.none() | st.floats()
records = st.none() | st.tuples(nullable_floats, st.none() | st.text(max_size=3))
rows = st.lists(
    st.tuples(nullable_floats, records, st.lists(records, max_size=4)),
    min_size=3,
    max_size=12,
)

SCHEMA = "id int, n double, one struct<a:double,b:string>, many array<struct<a:double,b:string>>"
REVERSED_SCHEMA = "many array<struct<b:string,a:double>>, one struct<b:string,a:double>, n double, id int"


@fast_settings
@given(rows, st.sampled_from(Mode))
def test_comparison_ignores_row_column_element_and_field_order(frame, data, mode):
    def reverse_fields(record):
        return record and record[::-1]

    source = frame(SCHEMA, *[(key, *row) for key, row in enumerate(data)])
    reordered = [
        ([reverse_fields(item) for item in array[::-1]], reverse_fields(struct), n, key)
        for key, (n, struct, array) in enumerate(data)
    ]
    counts = summary(
        source, frame(REVERSED_SCHEMA, *reordered[::-1]), "id", mode=mode
    ).collect()
    assert {(row.n_checked > 0, row.n_failed) for row in counts} == {(True, 0)}


@fast_settings
@given(rows, records)
def test_extra_array_element_causes_exactly_one_mismatch(frame, data, extra_element):
    source_rows = [(key, *row) for key, row in enumerate(data)]
    target_rows = [
        (*source_rows[0][:3], [*source_rows[0][3], extra_element]),
        *source_rows[1:],
    ]
    mismatches = content_mismatches(
        frame(SCHEMA, *source_rows), frame(SCHEMA, *target_rows), "id"
    )
    assert_same_rows(mismatches, [(0, ["many"])])


nullable_bits = st.sampled_from([None, 0, 0, 1])
low_cardinality_rows = st.lists(
    st.tuples(
        nullable_bits,
        nullable_bits,
        nullable_bits,
        nullable_bits,
        st.tuples(nullable_bits),
    ),
    min_size=25,
    max_size=40,
)


@fast_settings
@given(low_cardinality_rows, low_cardinality_rows)
def test_content_failure_counts_match_brute_force(frame, source_rows, target_rows):
    def differs(a, b) -> bool:
        return a[4] != b[4] or any(
            None not in pair and pair[0] != pair[1] for pair in zip(a, b)
        )

    expected = []
    for key in (0, 1):
        failed = [
            differs(a, b)
            for a, b in product(source_rows, target_rows)
            if a[0] == b[0] == key
        ]
        if any(failed):
            expected.append((key, len(failed), sum(failed)))
    schema = "id int, x int, y int, z int, record struct<a:int>"
    actual = count_content_failures(
        frame(schema, *source_rows), frame(schema, *target_rows), "id"
    )
    assert_same_rows(actual, expected)
