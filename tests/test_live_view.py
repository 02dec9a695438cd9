"""Tests for the live view across refreshes and restarts."""

from barograph.streaming.live import LiveView, run_live_view
from barograph.streaming.refresh_log import RefreshLog
from tests.builders import at, messages, payload
from tests.comparison import assert_same_rows, collect_rows


def test_view_tracks_latest_readings_across_restarts(spark, tmp_path, topic):
    def ingest_batch(first_id, *payloads):
        topic.land(messages(spark, *payloads, first_id=first_id))
        view_dir = f"{tmp_path}/view"
        cities = ["Ashby", "Brill"]
        return run_live_view(
            spark, topic, view_dir, cities, refresh=None, start="earliest"
        )

    view = ingest_batch(
        1,
        payload(5, wind_kph=55, condition="Windy"),
        b"made-up junk",
        payload(5, location="Brill", condition="Mist"),
        payload(5, location="Corve", wind_kph=90),
    )
    assert collect_rows(view.advisories().select("location", "advisory")) == [
        ("Ashby", "wind")
    ]
    assert collect_rows(view.banner()) == [("Mist", 1, 2, "🌍")]

    view = ingest_batch(
        10,
        payload(9, condition=None),
        payload(1, wind_kph=99),
        payload(5, location="Brill", condition="Windy"),
    )
    assert collect_rows(view.latest().select("location", "timestamp", "condition")) == [
        ("Ashby", at(9), None),
        ("Brill", at(5), "Windy"),
    ]
    assert view.advisories().isEmpty()
    assert collect_rows(view.banner()) == [("Windy", 2, 2, "💨")]


def test_input_over_limit_is_deferred_to_next_refresh(
    spark, tmp_path, topic, monkeypatch
):
    batch_sizes = []
    monkeypatch.setattr(
        LiveView, "refresh", lambda _, df: batch_sizes.append(df.count())
    )
    for i in range(3):
        topic.land(messages(spark, payload(i), first_id=i))
    run_live_view(
        spark, topic, str(tmp_path), refresh=None, start="earliest", max_per_refresh=2
    )
    assert batch_sizes == [2, 1]


def test_view_with_empty_city_list_is_empty(spark, tmp_path):
    view = LiveView(spark, str(tmp_path), cities=[])
    assert collect_rows(view.banner()) == [("", 0, 0, "🌍")]
    view.refresh(messages(spark, payload(wind_kph=99)))
    assert view.latest().isEmpty()
    assert collect_rows(view.banner()) == [("", 0, 0, "🌍")]


def test_unfiltered_view_excludes_null_locations(spark, tmp_path):
    view = LiveView(spark, str(tmp_path))
    view.refresh(messages(spark, payload(location=None), payload(location="")))
    assert collect_rows(view.latest().select("location")) == [("",)]


def test_feed_and_charts_retain_latest_messages_across_restarts(spark, tmp_path):
    first_df = messages(
        spark, payload(0), payload(2, humidity=5), payload(2, humidity=5)
    )
    second_df = messages(spark, *[payload(1, location="Brill")] * 198, first_id=10)
    for batch_df in (first_df, second_df, second_df, first_df):
        view = LiveView(spark, str(tmp_path), ["Ashby"])
        view.refresh(batch_df)
    assert collect_rows(view.feed().select("feed_rank", "message_id")) == [
        (1, 3),
        (2, 2),
    ]
    assert view.charts().count() == 8
    humidity_df = (
        view.charts().filter("metric = 'humidity'").select("message_id", "value")
    )
    assert_same_rows(humidity_df, [(2, 5), (3, 5)])


def test_log_has_one_row_per_refresh_and_city_and_never_reverts_to_older_readings(
    spark, tmp_path
):
    arrivals = [
        (1, payload(5)),
        (9, payload(6, wind_kph=50)),
        (12, payload(-60, pressure_mb=900)),
        (8, payload(0, location="Brill")),
        (35, payload(7)),
    ]
    for batch_id, (arrival_second, value) in enumerate(arrivals):
        log = RefreshLog(spark, str(tmp_path))
        batch_df = messages(
            spark, value, first_id=batch_id, received_at=at(arrival_second / 60)
        )
        log.add(batch_df, batch_id)
        log.add(batch_df, batch_id)
    assert_same_rows(
        log.read().select("refresh_at", "location", "timestamp", "advisories"),
        [
            (at(10 / 60), "Ashby", at(6), "wind"),
            (at(20 / 60), "Ashby", at(6), "wind"),
            (at(20 / 60), "Brill", at(0), ""),
            (at(40 / 60), "Ashby", at(7), ""),
        ],
    )
