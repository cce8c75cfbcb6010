import re
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

from tests.support import assert_same_rows, create_df, read_dataset_ticks, tick
from tickboard.operators.report import rate_change_report
from tickboard.operators.screening import build_screened_report
from tickboard.plans import quality


def canonical(spelling):
    stem = unicodedata.normalize("NFKC", spelling or "").partition(".")[0]
    return re.sub("[^A-Za-z]", "", stem).upper() or None


def test_spellings_are_grouped_by_their_canonical_form(spark, data_dir):
    counts = Counter(
        t.currency_pair for t in read_dataset_ticks(data_dir) if t.currency_pair
    )
    spellings_by_code = defaultdict(list)
    for spelling in sorted(counts, key=lambda spelling: (-counts[spelling], spelling)):
        spellings_by_code[canonical(spelling)].append(spelling)
    expected = [
        (spelling, canonical_code, counts[spelling], spelling == spellings[0])
        for canonical_code, spellings in spellings_by_code.items()
        for spelling in spellings
        if canonical_code and len(spellings) > 1
    ]
    assert_same_rows(quality.pair_code_variants(spark, data_dir), expected)


def test_merged_spelling_report_matches_report_on_normalized_ticks(spark, data_dir):
    ticks = read_dataset_ticks(data_dir)
    normalized_ticks = [
        t._replace(currency_pair=canonical(t.currency_pair)) for t in ticks
    ]
    expected = rate_change_report(create_df(spark, normalized_ticks))
    assert_same_rows(quality.merged_spelling_report(spark, data_dir), expected)


def test_spike_at_close_flags_row_as_suspect(spark):
    rates = {-3: 2, -2: 2, -1: 20, 60_000: "2.2"}
    ticks = [tick(offset, offset, "A", rate) for offset, rate in rates.items()]
    expected = ("A", Decimal("2.2"), "-89.000%", Decimal("2.2"), "10.000%", True)
    assert_same_rows(build_screened_report(create_df(spark, ticks)), [expected])
