from sentiflow.operators import cleaning
from sentiflow.sources.csv_lines import parse_labelled_csv_lines, read_labelled_csv

# Lines of a made-up training file; the header's names do not matter.
LINES = ["a,b,c", '1,0,   so sad  ', '2,1,"good, very good"', "x,1,bad id", "4,,no label",
         "5,pos,word label", "6,1,", '7,0,"   "', "8,NaN,nan label", "9,1,left,right",
         '10,1,"say ""hi"" now"', "11,1", '12,1,""', "", " \t ", "13,2,two", " 7, 1,padded"]

EXPECTED_CLEAN = [(0.0, "so sad"), (1.0, "good, very good"), (1.0, "bad id"), (0.0, ""),
                  (1.0, "left"), (1.0, '"say ""hi"" now"'), (2.0, "two"), (1.0, "padded")]


def lines_df(spark):
    rows = [("f.csv", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_parse_and_clean(spark):
    parsed = parse_labelled_csv_lines(lines_df(spark))
    assert parsed.count() == len(LINES) - 3  # header and two blank lines
    clean = cleaning.load_training_rows(parsed).orderBy("line_no").collect()
    assert [(r.label, r.text) for r in clean] == EXPECTED_CLEAN
    ids = {r.line_no: r.id for r in parsed.collect()}
    assert ids[4] is None and ids[17] is None and ids[2] == 1


def test_lines_parse_like_csv_reader(spark, tmp_path):
    path = tmp_path / "train.csv"
    path.write_text("\n".join(LINES) + "\n", encoding="utf-8")
    from_file = read_labelled_csv(spark, str(path))
    from_lines = parse_labelled_csv_lines(lines_df(spark))
    fields = ["id", "label", "original_text"]

    def key(r):
        return tuple("nan" if isinstance(v, float) and v != v else v for v in r)
    assert (sorted(map(key, from_file.select(fields).collect()), key=repr)
            == sorted(map(key, from_lines.select(fields).collect()), key=repr))


def test_rejects_partition_the_data_lines(spark):
    parsed = parse_labelled_csv_lines(lines_df(spark))
    with_line = parsed.join(lines_df(spark), ["file_name", "line_no"])
    rejects = cleaning.training_rejects(with_line)
    reasons = {r.line_no: r.reason for r in rejects.collect()}
    assert reasons == {5: "bad_label", 6: "bad_label", 7: "no_text", 9: "bad_label",
                       12: "no_text", 13: "no_text", 16: "label_out_of_range"}
    kept = cleaning.trainable_rows(parsed).count()
    assert kept + len(reasons) == parsed.count()
