"""Which landed workbooks can be read, and how their headings differ from those expected."""

from chronopaie import jobs
from chronopaie.sources.workbooks import workbook_formats
from workbook_builder import HEADER, Formula, workbook


def test_formats_of_made_up_workbooks(spark):
    plain = workbook([HEADER[:7], [1, 45446, "A", 7.5, 0, 1, 0], [None, None, "NA"]], trailing_empty_rows=3)
    other = workbook([["remarque", "date", "Date", "id_employe", " nb_heure", "remarque", "", 12], [], [Formula("1+1", 2)]],
                     inline=True, second_sheet=[HEADER])
    files = {"a.xlsx": plain, "b.xlsx": other, "cut.xlsx": plain[:-30], "text.xlsx": b"hello", "none.xlsx": None,
             "empty.xlsx": workbook([])}
    found = {r.path: tuple(r)[1:] for r in workbook_formats(spark.createDataFrame(
        list(files.items()), "path STRING, content BINARY")).collect()}
    unreadable = (False, None, None, None)
    assert found == {
        "a.xlsx": (True, [], [], 2),
        "b.xlsx": (True, ["chauffeur", "id_chantier", "nb_heure", "trajet", "transport"], [" nb_heure", "12", "Date", "remarque"], 1),
        "cut.xlsx": unreadable, "text.xlsx": unreadable, "none.xlsx": unreadable,
        "empty.xlsx": (True, sorted(HEADER[:7]), [], 0)}


def test_a_damaged_part_makes_a_workbook_incomplete(spark):
    # Made-up damage inside the second sheet, which nothing else reads.
    whole = workbook([HEADER[:7]], second_sheet=[["find me"]])
    place = whole.index(b'<worksheet', whole.index(b"sheet2.xml"))
    files = [("a", whole), ("b", whole[:place] + b"#" + whole[place + 1:])]
    found = workbook_formats(spark.createDataFrame(files, "path STRING, content BINARY"))
    assert {r.path: r.lisible for r in found.collect()} == {"a": True, "b": False}


def test_every_landed_workbook_has_a_row(spark, sf0001):
    files = spark.read.parquet(f"{sf0001}/classeurs.parquet")
    found = jobs.workbook_format_audit(spark, sf0001)
    assert found.count() == files.count() and found.where("lisible AND lignes > 0").count() > 0
