import pytest

from isotherm.sources.readings import read_readings


def test_csv_headers_are_normalized_and_values_are_kept_as_strings(spark, tmp_path):
    file = tmp_path / "readings.csv"
    file.write_text(
        'Source,dt,"AverageTemperature",City,Country,Latitude,Longitude\n'
        'x,2000-01-01, 1.50,"Fort ""A"", North",Åland ,57.05N,10.33E\n'
        'y,2000-02-01,,"",NULL\n',
        encoding="utf-8",
    )
    full_row, short_row = read_readings(spark, str(file)).collect()
    assert (full_row.Source, full_row.average_temperature) == ("x", " 1.50")
    assert (full_row.city, full_row.country) == ('Fort "A", North', "Åland ")
    assert full_row.average_temperature_uncertainty is None
    assert (short_row.average_temperature, short_row.city, short_row.latitude) == (
        None,
        None,
        None,
    )
    assert short_row.country == "NULL"


def test_rejects_csv_missing_required_column(spark, tmp_path):
    file = tmp_path / "readings.csv"
    file.write_text("dt,city,country,latitude,longitude\n")
    with pytest.raises(ValueError, match="average_temperature"):
        read_readings(spark, str(file))


@pytest.mark.parametrize(
    "multi_line, valid", [(False, ["Whole"]), (True, ["Two\nLines", "Whole"])]
)
def test_row_with_wrong_field_count_is_invalid(spark, tmp_path, multi_line, valid):
    file = tmp_path / "readings.csv"
    file.write_text(
        "dt,AverageTemperature,City,Country,Latitude,Longitude\n"
        '2000-01-01,1,"Two\nLines",Aland,1N,1E\n'
        "2000-01-01,2,One,Too,Many,1N,1E\n"
        "2000-01-01,3,Whole,Aland,1N,1E\n"
    )
    readings = read_readings(spark, str(file), multi_line).dropna(
        subset="average_temperature"
    )
    assert [row.city for row in readings.select("city").collect()] == valid
