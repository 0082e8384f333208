"""A small synthetic delivery of source files, with hand-calculated expected marts."""

from __future__ import annotations

from playmill.schemas import GAMES

FILES = {
    "games.csv": ",".join(GAMES.names)
    + '''
10,Alpha,2020-01-01,true,false,false,Very Positive,90,100,2.0,2.0,0.0,true
20,"Beta, ""Gold""",2020-02-01,true,true,false,Very Positive,90,50,2.01,2.01,0.0,true
30,Gamma,2020-03-01,true,true,true,Positive,70,40,0.0,0.0,0.0,true
40,Delta,2020-04-01,true,false,false,Mixed,50,30,40.5,81.0,50.0,false
50,Epsilon,2020-05-01,true,false,false,Negative,30,20,9.99,9.99,0.0,true
60,Alpha dlc Pack,2020-06-01,true,false,false,Very Positive,90,10,4.99,4.99,0.0,true
70,,2020-07-01,true,false,false,Negative,10,10,300.0,300.0,0.0,true
80,Beta SOUNDTRACK,2020-08-01,true,false,false,Positive,70,10,1.0,1.0,0.0,true
''',
    "recommendations.csv": """app_id,helpful,funny,date,is_recommended,hours,user_id,review_id
10,0,0,2022-01-01,true,0.5,1,1
10,2,0,2022-01-02,false,2.5,2,2
20,0,1,2022-01-03,true,3.5,1,3
30,0,0,2022-01-04,true,10.25,2,4
30,5,0,not-a-date,true,1.75,3,5
40,0,0,2022-01-06,false,1.5,3,6
60,0,0,2022-01-07,true,8.0,1,7
99,0,0,2022-01-08,true,5.0,2,8
""",
    "users.csv": """user_id,products,reviews
1,12,3
2,7,3
3,2,2
""",
    "games_metadata.json": """{"app_id": 10, "note": "ignored", "tags": ["Action", "Indie"]}
{"app_id": "20", "tags": ["Action", "Action"]}
{"app_id": 30, "tags": []}
{"app_id": 40, "tags": "Indie"}
{"app_id": 50, "tags": ["Puzzle"]}
{"app_id": 60, "tags": ["Indie"]}
{"app_id": 30, "tags": ["Hidden"]}
{"app_id": "abc", "tags": ["Skipped"]}
{"app_id": 70}
{"app_id": 80, "tags": null}
""",
}

HOURS_MART = [(10, 0.0), (30, 0.0), (50, 1.5), (70, 6.0), (90, 2.5)]
PRICE_MART = [("a", 1, 2, 1), ("b", 1, 1, 1), (None, 2, 3, 2)]
TAGS_MART = [("Action", 3, 3.0), ("Indie", 2, 4.5), ("Puzzle", 1, None)]
CORRELATION = [(5, 0.875)]


def write_delivery(delivery_dir):
    delivery_dir.mkdir()
    for name, content in FILES.items():
        (delivery_dir / name).write_text(content)
    return delivery_dir


def append_line(path, line):
    path.write_text(path.read_text() + line + "\n")
