from tessera.plans.metric_files import merge_metric_files

HEAD = "RegionID,RegionName,City,State,Metro,CountyName,SizeRank"


def test_merge_reads_each_header(spark, tmp_path):
    # made-up regions with text that a careless reader would change
    sets = {
        "neighborhood_rent_sfr": [HEAD + ",2012-02", '1,"Old ""Quay"", North",Town,AA,St. Mary-Port/Bay,,3,900.5'],
        "neighborhood_value_sfr": [HEAD + ",2012-01,2012-02", '1,Other name,Town,AA,M,C,3,100.0,',
                                   '1,Other name,Town,AA,M,C,3,100.0,', '2," two\nlines ","",AA,,C,4,,7.0']}
    for name, lines in sets.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part-0.csv").write_text("\n".join(lines) + "\n")
    got = {(r.RegionID, str(r.month)): r for r in merge_metric_files(spark, str(tmp_path)).collect()}
    assert sorted(got) == [(1, "2012-01-01"), (1, "2012-02-01"), (2, "2012-02-01")]
    first, second, third = [got[k] for k in sorted(got)]
    assert first.RegionName == second.RegionName == 'Old "Quay", North' and first.Metro == "St Mary_Port_Bay"
    assert (first.value, first.rent, second.value, second.rent) == (100.0, None, None, 900.5)
    assert (third.RegionName, third.City, third.Metro, third.value) == (" two\nlines ", "", None, 7.0)
