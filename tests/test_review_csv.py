"""Typing landed review CSV lines, on lines made up for this test."""

from tessera.plans import landed

HEADER = ("review_id,Clothing ID,Age,Title,Review Text,Rating,Recommended IND,Positive Feedback Count,"
          "Division Name,Department Name,Class Name")
# Lines made up for this test: quoting, blanks, decimals, bad values and repeats.
A = [
    HEADER,
    '1,10,33,"Nice, soft","She said ""wow"", twice",5,1,0,General,Tops,Knits',
    "2,11, ,,,4.0,0, 3 ,General,,Dresses",
    "3,12,n/a,T,Text,5,1,0,General,Tops,Knits",
    "4,13,40,T,Text,5,1,0,General,Tops",
    "",
    '5,14,41,"unclosed,Text,5,1,0,General,Tops,Knits',
    " ,15,42,T,Text,5,1,0,General,Tops,Knits",
    "6,16,43,T,Text,5,2,,General,Tops,Knits",
]
B = [
    HEADER,
    "1,99,99,later copy,Text,1,0,0,General,Tops,Knits",
    "7,17,44,T,Text,99999999999,1,0,General,Tops,Knits",
]


def test_typing_and_quarantine(spark):
    rows = ([("reviews-a.csv", i + 1, line) for i, line in enumerate(A)]
            + [("reviews-b.csv", i + 1, line) for i, line in enumerate(B)]
            + [("app-1.log", 1, "1,2,3")])
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    typed, quarantine = landed.type_review_lines(lines)
    got = {r.review_id: r for r in typed.collect()}
    assert sorted(got) == [1, 2, 6]
    one = got[1]
    assert (one.clothing_id, one.title, one.review_text, one.recommended) == (10, "Nice, soft", 'She said "wow", twice', True)
    two = got[2]
    assert (two.age, two.title, two.review_text, two.rating, two.recommended, two.positive_feedback,
            two.department_name) == (None, "", "", 4, False, 3, "")
    assert (got[6].recommended, got[6].positive_feedback) == (True, None)
    reasons = {(r.file_name, r.line_no): r.reason for r in quarantine.collect()}
    assert reasons == {("reviews-a.csv", 4): "not_an_integer", ("reviews-a.csv", 5): "field_count",
                       ("reviews-a.csv", 7): "field_count", ("reviews-a.csv", 8): "missing_review_id",
                       ("reviews-b.csv", 3): "not_an_integer"}
