"""CSV exports of workbooks.  Their rows are made up for the tests."""

import pytest

from stancewatch.sources.tables import SchemaMismatch, import_sheets, load_labeled_sample, load_watchlist

CELLS = ["two\nlines", "old\rmac", "both\r\nends", 'a "quote", twice ""', "C:\\path\\", " outer ", "\ttab", "é \u2028 日本", "", None, "null"]


def sheet(path, header, rows, line_end):
    """A CSV file as spreadsheets write it: only an empty text is quoted when empty."""
    cells = [["" if cell is None else '"' + str(cell).replace('"', '""') + '"' for cell in row] for row in rows]
    lines = [",".join(header), *map(",".join, cells)]
    path.write_text("".join(line + line_end for line in lines), encoding="utf-8-sig", newline="")
    return str(path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_cells_keep_what_they_hold(spark, tmp_path, line_end):
    rows = [(cell, "note", number, "C") for number, cell in enumerate(CELLS)]
    listed = sheet(tmp_path / "watchlist.csv", ["query", "extra", "query_rank", "candidate"], rows, line_end)
    labeled = sheet(tmp_path / "sample.csv", ["text", "row_id", "correct_sentiment"], [(row[0], row[2], row[0]) for row in rows], line_end)
    found = import_sheets(spark, listed, labeled).collect()
    expected = [("watchlist", number, "C", cell) for number, cell in enumerate(CELLS)]
    expected += [("labeled_sample", number, cell, cell) for number, cell in enumerate(CELLS)]
    assert [tuple(row) for row in found] == expected
    assert [row.query for row in load_watchlist(spark, listed, "csv").collect()] == CELLS
    assert [row.text for row in load_labeled_sample(spark, labeled, "csv").collect()] == CELLS


@pytest.mark.parametrize("header", [["query", "query_rank"], ["query", "query_rank", "name"], ["query", "query_rank", "query"]])
def test_unfit_headers_are_refused(spark, tmp_path, header):
    path = sheet(tmp_path / "watchlist.csv", header, [("a", 1, "b")[: len(header)]], "\n")
    with pytest.raises(SchemaMismatch):
        load_watchlist(spark, path, "csv")
