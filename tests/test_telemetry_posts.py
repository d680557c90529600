"""Telemetry, Q&A dump and access-log parsing and their KPIs on hand-built lines."""

from __future__ import annotations

import datetime as dt

from orchard.operators import posts as post_ops
from orchard.operators import telemetry as kpi
from orchard.sources.access_log import parse_access_log
from orchard.sources.posts import parse_posts
from orchard.sources.telemetry import extract_event_attributes, parse_device_events
from orchard.sources.text import field_count_profile

# Invented telemetry lines: repeated and valueless attributes, a truncated payload, a short line.
BOX = [
    's1^GET^100^t^<d><nv n="Duration" v="40"/><nv n="ChannelNumber" v="7"/><nv n="ChannelType" v="LiveTVMediaChannel"/></d>^D1^t2',
    's1^GET^100^t^<d><nv n="Duration" v="90"/><nv n="Duration" v="15"/></d>^D2^t2',
    's1^GET^100^t^<d><nv n="Duration" v="x"/><nv n="ChannelType" v="LiveTVMediaChannel"/></d>^D3^',
    's1^GET^100^t^<d><nv n="Duration" v="50"/><nv n="ChannelType" v="LiveTVMedia',
    's2^GET^107^t^<d><nv n="ButtonName" v="Mute"/></d>^D9^t',
    's2^GET^107^t^<d><nv n="ButtonName" v="Mute"/></d>^D1^t',
    's2^GET^107^t^<d><nv n="ButtonName" v="Mute"/></d>^D1^t',
    's2^GET^107^t^<d><nv v="orphan"/><nv n="Other"/></d>^D5^t',
    's3^POST^118^t^<d><nv n="ProgramId" v="P1"/><nv n="DurationSecs" v=""/><nv n="Frequency" v="Once"/></d>^D1^t',
    's3^POST^118^t^<d><nv n="ProgramId" v="P1"/><nv n="DurationSecs" v="30"/><nv n="Frequency" v="once"/></d>^D1^t',
    's3^POST^115^t^<d><nv n="ProgramId" v="P2"/><nv n="DurationSecs" v="12"/><nv n="Frequency" v="Once"/></d>^D2^t',
    's4^GET^102^t^<d><nv n="OfferId" v="O1"/><nv n="Price" v="9.5"/></d>^D1^t',
    's4^GET^113^t^<d><nv n="OfferId" v="O1"/><nv n="Price" v=""/></d>^D1^t',
    's4^GET^113^t^<d><nv n="Price" v="3.25"/></d>^D1^t',
    's5^GET^0^t^<d><nv n="ErrorCode" v="BadBlocks"/></d>^D7^t',
    's5^GET^101^t^<d><nv n="PowerState" v="On"/></d>^D7^t',
    's5^GET^101',
    '',
]


def _events(spark):
    lines = spark.createDataFrame([(x,) for x in BOX], "line string")
    return extract_event_attributes(parse_device_events(lines))


def test_parse_fields_and_short_lines(spark):
    lines = spark.createDataFrame([(x,) for x in BOX], "line string")
    rows = parse_device_events(lines).collect()
    assert len(rows) == len(BOX)
    assert tuple(rows[16]) == ("s5", "GET", "101", "", "", "", "")
    assert tuple(rows[17]) == ("", "", "", "", "", "", "")
    profile = {r.n_fields: r.n_lines for r in field_count_profile(lines).collect()}
    assert profile == {7: 14, 6: 1, 5: 1, 3: 1, 1: 1}


def test_attribute_map_rules(spark):
    rows = _events(spark).collect()
    assert rows[1].attrs == {"Duration": "15"}           # the later duplicate wins
    assert rows[3].attrs is None                          # truncated payload
    assert rows[7].attrs == {"Other": ""}                 # child without n skipped, missing v is ''
    assert rows[17].attrs is None                         # empty payload


def test_counting_kpis(spark):
    ev = _events(spark)
    assert tuple(kpi.live_tv_event_count(ev).first()) == (2, 2)
    assert tuple(kpi.power_state_event_count(ev).first()) == (1, 1)
    assert tuple(kpi.bad_block_event_count(ev).first()) == (1, 1)
    assert tuple(kpi.duration_extremes(ev).first()) == (0, 30)


def test_attribute_kpis(spark):
    ev = _events(spark)
    buttons = {r.button_name: r.device_ids for r in kpi.devices_by_button(ev).collect()}
    assert buttons == {"Mute": ["D1", "D1", "D9"], None: ["D5"]}
    programs = {r.program_id: r.durations for r in kpi.durations_by_program(ev).collect()}
    assert programs == {"P1": [0, 30], "P2": [12]}
    assert [tuple(r) for r in kpi.once_frequency_by_device(ev).collect()] == [("D1", 1), ("D2", 1)]
    assert [tuple(r) for r in kpi.top_devices_by_duration(ev, k=5).collect()] == [("D1", 40), ("D2", 15), ("D3", 0)]
    assert [tuple(r) for r in kpi.top_channels_by_duration(ev, k=5).collect()] == [(7, 40), (0, 15)]
    assert [tuple(r) for r in kpi.top_offers_by_price(ev, k=5).collect()] == [("O1", 9.5), (None, 3.25)]


# Invented dump lines: prolog, wrapper, indented rows, a tab, a cut-off row.
POSTS = [
    '<?xml version="1.0" encoding="utf-8"?>',
    '<posts>',
    '  <row Id="1" PostTypeId="1" CreationDate="2015-01-10T10:00:00.000" LastActivityDate="2015-07-09T09:00:00.000" '
    'Score="5" Title="Hadoop &amp; Spark" Tags="&lt;pyspark&gt;&lt;hdfs&gt;" AnswerCount="3" />',
    '\t<row Id="2" PostTypeId="1" CreationDate="2015-01-01T00:00:00.000" LastActivityDate="2015-07-01T00:00:00.000" '
    'Title="hadoopy things" Tags="&lt;bigdata&gt;" AnswerCount="0" />',
    '  <row Id="3" PostTypeId="2" ParentId="1" CreationDate="2015-01-11T00:00:00.000" Score="9" />',
    '  <row Id="4" PostTypeId="1" CreationDate="2016-02-01T00:00:00.000" Score="-2" Title="Other" Tags="&lt;x&gt;" />',
    '  <row Id="5" PostTypeId="1" CreationDate="2016-02-0',
    '</posts>',
]


def _posts(spark):
    return parse_posts(spark.createDataFrame([(x,) for x in POSTS], "line string"))


def test_parse_posts(spark):
    rows = {r.id: r for r in _posts(spark).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[1].title == "Hadoop & Spark" and rows[1].tags == "<pyspark><hdfs>"
    assert rows[1].creation_date == dt.datetime(2015, 1, 10, 10, 0)
    assert rows[3].parent_id == 1 and rows[4].answer_count is None and rows[2].score is None


def test_post_kpis(spark):
    p = _posts(spark)
    assert sorted(r.id for r in post_ops.questions(p).collect()) == [1, 2, 4]
    assert sorted(r.id for r in post_ops.questions_with_title_keyword(p).collect()) == [1, 2]
    assert post_ops.unanswered_question_count(p).first().n == 2
    assert post_ops.well_answered_question_count(p).first().n == 1
    # 180 days 23 hours is 180 whole days; 181 days exactly qualifies
    assert [(r.id, r.active_days) for r in post_ops.long_active_questions(p).collect()] == [(2, 181)]
    assert [r.id for r in post_ops.tagged_questions_between(p).collect()] == [1]   # 2 is on the bound
    assert [tuple(r) for r in post_ops.monthly_question_counts(p).collect()] == [("2015-01", 2), ("2016-02", 1)]
    assert [(r.id, r.score) for r in post_ops.top_questions_by_score(p, k=2).collect()] == [(1, 5), (2, 0)]


def test_access_log(spark):
    lines = spark.createDataFrame([
        ('10.0.0.1 - - [01/Mar/2023:00:03:39 +0000] "GET /a HTTP/1.0" 200 41',),
        ('localhost - bob [01/Mar/2023:01:00:00 -0500] "POST /b" 404 -',),
        ('h.example - - [01/Mar/2023:00:00:00 +0130] "GET /c HTTP/1.1" 500 7 "ref" "agent"',),
        ('junk line',), ('h - - [01/Mar/2023:00:00:00 +0000] "GET /d HTTP/1.1" 200',),
    ], "line string")
    rows = parse_access_log(lines).collect()
    assert tuple(rows[0]) == ("10.0.0.1", dt.datetime(2023, 3, 1, 0, 3, 39), "GET", "/a", "HTTP/1.0", 200, 41)
    assert rows[1].ts == dt.datetime(2023, 3, 1, 6, 0) and rows[1].protocol is None and rows[1].content_size is None
    assert rows[2].ts == dt.datetime(2023, 2, 28, 22, 30) and rows[2].status == 500
    assert all(v is None for v in rows[3]) and all(v is None for v in rows[4])


def test_access_log_fields_match_the_pattern_groups(spark):
    import re

    from orchard.sources.access_log import ACCESS_LOG_PATTERN
    # Made-up log lines, including broken and unusual ones.
    samples = [
        'a\x01b - - [02/Jan/2024:10:11:12 +0000] "GET /x HTTP/2" 201 0',
        'h - - [02/Jan/2024:10:11:12 -0930] "PUT /y" 304 -',
        'h - - [02/Jan/2024:10:11:12 +0000] "GET /z HTTP/1.1" 200 12 "-" "a b c"',
        'h - - [02/Jan/2024:10:11:12 +0000] "GET /z HTTP/1.1" 200 12\n',
        'h - - [02/Jan/2024:10:11:12 +0000] "GET /z HTTP/1.1" 200 12x',
        'h - - [02/Jan/2024:10:11:12 +0000] "GET" 200 1',
        '', ' ', None,
    ]
    got = parse_access_log(spark.createDataFrame([(x,) for x in samples], "line string")).collect()
    compiled = re.compile(ACCESS_LOG_PATTERN)
    for line, row in zip(samples, got):
        m = compiled.search(line) if line is not None else None
        if m is None:
            assert all(v is None for v in row), line
            continue
        host, stamp, method, endpoint, protocol, status, size = m.groups()
        when = dt.datetime.strptime(stamp, "%d/%b/%Y:%H:%M:%S %z").astimezone(dt.timezone.utc).replace(tzinfo=None)
        assert tuple(row) == (host, when, method, endpoint, protocol or None, int(status),
                              None if size == "-" else int(size)), line


def _xml_parses(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("from_xml(")


def test_filters_on_parsed_fields_parse_each_line_once(spark):
    assert _xml_parses(kpi.once_frequency_by_device(_events(spark))) == 1
    assert _xml_parses(kpi.top_offers_by_price(_events(spark))) == 1
    assert _xml_parses(post_ops.questions(_posts(spark))) == 1


def test_every_well_formed_element_is_read(spark):
    """Comments, CDATA, children named like the root and children of posts; all of it is made up."""
    good = ['<!-- a --><d><nv n="a" v="1"/></d>', '<d><nv n="a" v="1"/></d><!-- </d> b -->', '<d><d>x</d><nv n="a" v="1"/></d>', '<d><![CDATA[</d>]]><nv n="a" v="1"/></d>',
            '<?xml version="1.0"?><d><nv n="a" v="1"></nv></d> ', '''<d q='>'>it's<nv n="a" v="1"/></d>''']
    bad = ['<d><nv n="a" v="1"/></d>x', '<d><nv n="a" v="1"/></d><d/>', '<d><d><nv n="a" v="1"/></d>', '<d><nv n="a" v="1"/></d><!-- open', '<d><nv n="a" v="1"/>', "", "x"]
    lines = spark.createDataFrame([(f"s^r^1^t^{p}^d^",) for p in good + bad], "line string")
    found = {r.payload: r.attrs for r in extract_event_attributes(parse_device_events(lines)).collect()}
    assert [found[p] for p in good] == [{"a": "1"}] * len(good) and [found[p] for p in bad] == [None] * len(bad)
    rows = ['<row Id="3"><x/></row>', '<rowx Id="4" />', '<row Id="5"><row Id="6"/></row>', '\t<row Id="7"/> <!-- z -->', '<row Id="8"/><row/>', '<row Id="9"></x></row>', '<row Id="10"/>z']
    posts = parse_posts(spark.createDataFrame([(x,) for x in rows], "line string"))
    assert sorted(r.id for r in posts.collect()) == [3, 4, 5, 7]
