from tessera.sources.sheets import decoded, read_sheets, table_of

HEADER = ["id", "name"]


def test_the_header_is_found_below_any_preamble():
    table = 'id,name\r\n1,"a\r\nb"\r\n2,\r\n3,""\r\n\r\nsee the guide\r\n'
    want = [["1", "a\r\nb"], ["2", None], ["3", ""]]
    for above in ("", "Title\r\n", 'A "quoted\n"open quote, id,name\n\n\n', "id\nname\n"):
        assert list(table_of(above + table, HEADER)) == want
    assert list(table_of("id;name\n1;2", HEADER)) == [] and list(table_of("", HEADER)) == []


def test_sheets_in_different_encodings_stack(spark, tmp_path):
    for name, content in (("A", "Título\nid,name\n1,Ñandú\n".encode("cp1252")), ("B", "id,name\n2,Łódź".encode("utf-8-sig"))):
        (tmp_path / name).mkdir()
        (tmp_path / name / "sheet.csv").write_bytes(content)
    assert decoded("–".encode("cp1252")) == "–"
    assert {tuple(r) for r in read_sheets(spark, str(tmp_path), HEADER).collect()} == {("A", "1", "Ñandú"), ("B", "2", "Łódź")}
