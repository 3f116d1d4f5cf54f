import io
import zipfile

import numpy as np
import pytest

from metricwatch.llm import mixing, warc


def test_shares_stop_at_three_times_the_size_and_the_excess_is_shared():
    assert mixing.share_out([10, 100, 100], [5, 2, 1]) == pytest.approx([30, 120, 60])
    assert mixing.share_out([0, 0], [5, 2]) == [0, 0]
    assert mixing.share_out([], []) == []


def test_settled_words_stay_near_the_expected_ones():
    sizes = sorted(np.random.default_rng(1).integers(1, 3000, 400).tolist(), reverse=True)
    for seed in range(20):
        p = mixing.settle_source(0.37, sizes, np.random.default_rng(seed))
        assert sum(0 < x < 1 for x in p) <= 1
        assert sum(a * b for a, b in zip(p, sizes)) == pytest.approx(0.37 * sum(sizes))


def test_zip_members_are_found_in_place():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        with package.open("a", "w", force_zip64=True) as member:
            member.write(b"first")
        package.writestr("b", b"second")
    found = warc.members(file, len(file.getvalue()))
    assert {k: file.getvalue()[s:s + n] for k, (s, n) in found.items()} == {"a": b"first", "b": b"second"}


def test_records_round_trip():
    fields, http, payload = warc.parse_record(warc.record(7, "http://a/b c", b"x\r\n\r\ny", None))
    assert (fields["WARC-Type"], fields["WARC-Target-URI"], payload) == ("response", "http://a/b%20c", b"x\r\n\r\ny")
    fields, http, payload = warc.parse_record(warc.record(7, None, b"abc", 9))
    assert (fields["WARC-Refers-To"], payload, b"Content-Length: 3" in http) == ("<urn:page:9>", b"", True)
