"""Synthetic branch office CSV uploads with deliberately malformed content."""

from datetime import datetime

from tests.support.tables import with_ids

_FILES = [
    (
        "employees",
        "north/staff.csv",
        "emp_id,name,region,role\n"
        'B1,"Lee, Kim",North,AE\n'
        'B2,"Jo ""JJ"" Ray",South,SDR\n'
        "B2, padded ,South,Manager\n"
        'B3,"NA",East,AE\n'
        "\n"
        "B4,back\\slash\n"
        "B5,Ольга,West,AE,\n"
        'B6,"",West,AE\n'
        '"B7","""",West,"AE"',
    ),
    (
        "sales",
        "north/sales.csv",
        "emp_id,month,sales\nB1,Jan,99999\nB1,Mar,5\n",
    ),
    (
        "sales",
        "north/sales.csv",
        '\ufeffsales,"month",emp_id\r\n'
        "1200.5,Jan,B1\r\n"
        "1300,Jan,B1\r\n"
        "tbd,Feb,B1\r\n"
        '"100.10",Feb,B1\r\n'
        "\r\n"
        "NaN,Jan,B2\r\n"
        "700,Jan,B2\r\n"
        "900,Feb,B2\r\n"
        "-0.5,Jan,B7\r\n"
        "50,Jan,B3\r\n"
        "60,Jan,\r\n",
    ),
    (
        "sales",
        "south/sales.csv",
        "emp_id,month,sales\n"
        "B1,Jan,1\n"
        "B7,Feb,0\n"
        "B8,Jan,$1200\n"
        'B8,Feb,"1,200.00"\n'
        "B8,Mar,1,200.00\n"
        "B8,Apr,1.234\n"
        "B8,May,1e3\n"
        "B8,Jun, 12\n"
        "B8,Jul,+12\n"
        "B8,Aug,12.\n"
        "B8,Sep,.5\n"
        "B8,Oct,١٢\n"
        "B8,Nov,0000000000000012\n"
        "B8,Dec,00000000000000012\n"
        " \n"
        ",,\n"
        "#N/A,<NA>,None\n"
        "emp_id,month,sales\n",
    ),
    (
        "targets",
        "north/targets.csv",
        "month,emp_id,target\n"
        "Jan,B1,1000\nFeb,B1,null\nMar,B1,1\nJan,B2,1\nFeb,B2,900\nFeb,B2,800\nJan,B3,1\n"
        "Feb,B7,n/a\nJan,,1\nJan,B9,1234567890123456.78",
    ),
    ("targets", "east/targets.csv", "emp_id,month,target\nB1,Jan,5\n"),
    ("targets", "east/targets.csv", None),
    ("targets", "wrong/columns.csv", "emp_id,month,sales\nB1,Jan,5\nB1,Feb,5,6\n"),
    ("sales", "wrong/case.csv", "Emp_Id,month,sales\nB1,Jan,5\n"),
    ("sales", "wrong/repeated.csv", "emp_id,month,sales,sales\nB1,Jan,5,5\n"),
    ("sales", "wrong/late_header.csv", "\nemp_id,month,sales\nB1,Jan,5\n"),
    ("expenses", "wrong/dataset.csv", "emp_id,month,sales\nB1,Jan,5\n"),
    ("sales", "bare/empty.csv", ""),
    ("sales", "bare/header.csv", "emp_id,month,sales"),
]

UPLOADS = with_ids(
    [(dataset, name, datetime(2025, 3, 1), text) for dataset, name, text in _FILES]
)
