"""Files that grow while they are read: every line once, with its number, in whatever pieces it arrives."""

import os

import pytest
from ingestra.sources.growing_files import GrowingLines

EVENT = '{"table_name": "t", "data": {"a": %s}}\n'


@pytest.mark.parametrize("range_bytes", [1, 7, 64, 1 << 20])
def test_ranges_cover_each_line_once(tmp_path, range_bytes):
    lines = ["", "short", "é" * 40, "", "a\rb c", "x" * 200_000, "last"]
    (tmp_path / "sub").mkdir()
    data = "".join(f"{line}\n" for line in lines).encode()
    reader = GrowingLines({"path": str(tmp_path), "rangeBytes": str(max(range_bytes, len(data) // 5000))}).streamReader(None)
    start, got = reader.initialOffset(), []
    for size in (0, 1, 3, 12, 30, 90, 150, 100_000, len(data) - 1, len(data)):  # cuts inside lines and characters
        (tmp_path / "sub" / "f.jsonl").write_bytes(data[:size])
        end = reader.latestOffset()
        for part in reader.partitions(start, end):
            rows = list(reader.read(part))
            assert [row[2] for row in rows] == list(range(len(rows)))
            got += [row[3] for row in rows]
        start = end
    assert got == lines
    assert reader.partitions(start, reader.latestOffset()) == []
    with pytest.raises(ValueError, match="shorter"):
        reader.partitions({"sub/f.jsonl": len(data) + 1}, end)
