"""Synthetic edge-case tables for the tests. The corrupt files and archives are intentional."""

import gzip
import random
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

from tests import build
from tests.brute_force import SYMMETRIES

# The last two values sort differently by code point than by UTF-16 code unit.
DATASETS = (
    ["KGS"] * 6
    + ["GoGoD"] * 3
    + [None, "", "kgs", "KGS ", "A name, far longer than any padding", "ｚ", "𝄞"]
)
PLAYERS = ["bot"] * 8 + [None, "", "Bot", "ann", "bo", "cy", "dee", "eli", "ｚ", "𝄞"]
RANKS = ["3d"] * 6 + [
    "3D",
    "3d?",
    "1k",
    "30k",
    "9p",
    "03d",
    "?",
    "3d\n",
    "100k",
    "٣d",
    "",
    None,
]
DELAYS = [
    0,
    0.0005,
    5,
    5,
    5,
    59.999999,
    60,
    60.000001,
    61,
    300,
    3660,
    90_000,
    -0.0015,
    -200_000,
]
FIRST_HOUR = datetime(2024, 3, 10)


def _random_game_version(rng: random.Random) -> dict:
    second = rng.choice([0, 1800, 3599, 3599.999999, rng.randrange(3600)])
    event_time = FIRST_HOUR + timedelta(
        hours=rng.choice([*range(9), 22, 23, 24, 25, 27, 50, -250]), seconds=second
    )
    return {
        "dataset": rng.choice(DATASETS),
        "game_length": rng.choice(
            [None, -1, -701, 0, *rng.choices(range(1, 400), k=16)]
        ),
        "winner": rng.choice(
            ["black", "white"] * 8 + ["none", "Black", "draw", "", None]
        ),
        "event_time": rng.choice([event_time] * 20 + [None]),
        "arrival_time": event_time + timedelta(seconds=rng.choice(DELAYS)),
        "black_player": rng.choice(PLAYERS),
        "white_player": rng.choice(PLAYERS),
        "black_rank": rng.choice(RANKS),
        "white_rank": rng.choice(RANKS),
        "handicap": rng.choice([0, 0, 0, 2, -1, 2**31 - 1, None]),
        "komi": rng.choice(
            [6.5, 6.5, 0.0, -0.0, -5.5, 1e300, float("nan"), float("inf"), None]
        ),
    }


def make_deliveries() -> list[dict]:
    rng = random.Random(7)
    games = [build.make_delivery(**_random_game_version(rng)) for _ in range(700)]
    games += [
        build.make_delivery(
            **_random_game_version(rng), file_name=rng.choice(games)["file_name"]
        )
        for _ in range(100)
    ]
    games += [
        build.make_delivery(
            **_random_game_version(rng), file_name="sent, again and again.sgf"
        )
        for _ in range(100)
    ]
    for original in rng.sample(games, 40):
        tied_fields = {name: original[name] for name in ("file_name", "arrival_time")}
        games.append(build.make_delivery(**_random_game_version(rng) | tied_fields))
    games += rng.choices(games, k=50)
    games += [
        build.make_delivery(2**31 - 1, FIRST_HOUR, dataset="huge") for _ in range(3)
    ]
    games += [
        build.make_delivery(length, FIRST_HOUR, dataset="negative", winner=None)
        for length in (-(2**31), -2, -1, 0)
    ]
    games.append(
        build.make_delivery(
            5, datetime(1969, 12, 31, 23, 59, 59, 500_000), arrival_time=FIRST_HOUR
        )
    )
    games += [
        build.make_win(
            f"rung {depth + 1}", f"rung {depth}" if depth else "bot", FIRST_HOUR
        )
        for depth in range(3)
    ]
    games.append(build.make_win("hermit", "other hermit", FIRST_HOUR))
    rng.shuffle(games)
    return games


EDGE_CASE_RECORDS = [
    None,
    b"",
    b"not a record",
    b"(no start)",
    b"(;RE[B+R];B[aa",
    b"(;C[never closed ) (;B[aa]",
    b"(;C[escaped end\\])",
    b"(;)",
    b"(\x0b;B[aa])",
    b"junk [ ) \xff\xfe ( \r\n\t;RE[w+0.5];B[aa];W[];B[tt])",
    b"(;HA[ 2 ]AB[dd] [pp]AW[aa]PB[x]PW[]RE[W+T];W[cc]WL[30];B[dc]BL[20])",
    b"(;RE[0];B[aa](;W[bb];B[cc])(;W[dd];B[ee](;W[ff])();W[gg]);B[hh])",
    b"(;C[x \\] ;B[zz\\] ) RE[W+R\\]]RE[B+2.5];B[\\a\\a])",
    b"(;C[ends in a backslash\\\\]RE[\\B+\\F];B[aa][bb];W[xB[aa])",
    b"(;RE[];RE[B+R];b[aa];aB[aa];1B[ab];[B][ac];B B [ad];W)",
    b"(;RE[Void];C[hi]B[aa] ; W \n[bb];W[s];B[sss];W[AA];B[\xe9a];W[ta])",
    b"(;RE[ B+R]SZ[09]KM[+6.50]DT[2023-02-29];B[ii];W[ja])",
    b"(;RE[Both lost]SZ[19\n]KM[6.]DT[1599-12-31];B[aa])",
    b"(;RE[B+1.5\n]SZ[ 19]KM[-0]HA[1000]DT[1600-01-01,02];B[aa])",
    b"(;RE[b+007]SZ[20]KM[1e3]DT[about 18500];B[aa])",
    b"(;RE[W++R]SZ[0]DT[99]PB[first][second];PB[third])",
    b"(;RE[W+R];B[aa]) [ ( ;RE[B+R];B[aa];W[bb])(;B[aa](;W[bb])",
    b"(;B[aa](;W[bb])",
    "﻿(;PB[José]PW[\\碁 𝄞]RE[B+Résign];B[aa])".encode(),
    "(;PB[José]PW[Ā\x85]C[".encode() + b"\xe9\x85\x00];B[aa])",
    b"(;C[" + b";B[aa\\] )" * 50_000 + b"];B[aa])",
    b"(;RE[W+1]" + b"(;B[aa]" * 3000 + b")" * 3001,
]

EDGE_CASE_PATHS = [
    "KGS/other/2001-05-19-3.sgf",
    "KGS/other/a.sgf",
    "KGS/x-19-y/A.SGF",
    "KGS/x-19-y/_a, 100%.sgf",
    "KGS/x-19-y/.b c.sgf",
    "GoGoD/Non19x19/a.sgf",
    "GoGoD/KGS-cup/a.sgf",
    "kgs/x-19-/a.sgf",
    "KGS-19-.sgf",
    "notes.txt",
]

_FRAGMENTS = r"(;|(;|(|)|)|;|[|]|\| |B|W|RE|AB|aa|B[pd]|W[tt]|RE[w+3]".split("|")


def make_game_files() -> list[dict]:
    rng = random.Random(11)

    def random_points(n_moves: int) -> list[str]:
        return [
            "".join(rng.choices("abcdefghijklmnopqrs", k=2)) for _ in range(n_moves)
        ]

    contents = list(EDGE_CASE_RECORDS)
    contents += [
        "".join(rng.choices(_FRAGMENTS, k=rng.randrange(5, 40))).encode()
        for _ in range(300)
    ]
    base_moves = ["jj", "dd", *random_points(22)]
    for index, transform in enumerate(SYMMETRIES):
        moves = [*map(transform, base_moves), "tt" if index % 2 else "", "z9"]
        contents.append(
            build.make_sgf_record(moves, f"RE[{'BW'[index == 7]}+R]C[copy {index}]")
        )
    contents += [
        build.make_sgf_record([*base_moves, "", last_move])
        for last_move in ("9z", "ap", "aps")
    ]
    contents += [
        build.make_sgf_record(base_moves[:length]) for length in (19, 19, 20, 20)
    ]
    for _ in range(60):
        headers = f"PB[p{rng.randrange(9)}]PW[p{rng.randrange(9)}]DT[{rng.randrange(1990, 2015)}]RE[W+3.5]"
        contents.append(
            build.make_sgf_record(
                [*base_moves[: rng.randrange(12)], *random_points(rng.randrange(40))],
                headers,
            )
        )

    directories = ["KGS/set-19-", "KGS/set-19-", "GoGoD/1990", "GoGoD/1990", "inbox"]
    files = [
        (f"{directories[index % 5]}/{index}.sgf", content)
        for index, content in enumerate(contents)
    ]
    files += [(path, build.make_sgf_record(["aa"])) for path in EDGE_CASE_PATHS]
    files += [
        (f"KGS/done-19-/{name}", content) for name, content in _EXTRACTED_FILES.items()
    ]
    files += [
        ("KGS/hollow/stray.txt", b"x"),
        ("KGS/done-19-x/neighbour.txt", b"x"),
        ("KGS/bad/stray.txt", b"x"),
    ]
    return [
        build.make_game_file(
            path, content, FIRST_HOUR + timedelta(minutes=rng.randrange(1800))
        )
        for path, content in files
    ]


_GAME = build.make_sgf_record(["aa", "bb"])
_EXTRACTED_FILES = {
    "same.sgf": _GAME,
    "changed.sgf": _GAME[::-1],
    "null.sgf": None,
    "deep/extra.txt": None,
}


def downloads() -> list[dict]:
    entries = [
        ("games/", b""),
        ("games/1.sgf", b"an earlier namesake"),
        ("games/1.sgf", _GAME),
        ("games/碁..sgf", build.make_sgf_record(["aa"], "RE[W+R]")),
        ("games/cut.sgf", _GAME[:-1]),
        ("empty.sgf", b""),
        ("readme.txt", b"hello"),
        ("/rooted.sgf", _GAME),
        ("games/../../escape.sgf", _GAME),
    ]
    uncompressed_zip = build.make_zip(entries, zipfile.ZIP_STORED)
    zip_without_utf8_flag = build.make_zip(
        [("XX-19-.sgf", _GAME)], zipfile.ZIP_STORED
    ).replace(b"XX", "é".encode())
    archives = {
        "full-19-.v2.zip": build.make_zip(entries),
        "bzip-19-.zip": build.make_zip(entries, zipfile.ZIP_BZIP2),
        "lzma-19-.zip": build.make_zip(entries, zipfile.ZIP_LZMA),
        "small-boards.zip": uncompressed_zip,
        "no_suffix": zip_without_utf8_flag,
        "hidden-damage-19-.zip": uncompressed_zip.replace(b"an earlier", b"AN EARLIER"),
        "cut-19-.zip": uncompressed_zip[:-10],
        "gzip-19-.zip": gzip.compress(_GAME),
        "null.zip": None,
        "empty.zip": b"",
        "no-entries.zip": build.make_zip([]),
        "hollow.zip": build.make_zip([]),
        "bad.zip": b"<html>not found</html>",
        "done-19-.zip": build.make_zip(
            (f"{name}.sgf", _GAME) for name in ("same", "changed", "null", "missing")
        ),
        "done-19-.jar": build.make_zip([("same.sgf", _GAME)]),
    }
    return [build.make_download(name, content) for name, content in archives.items()]


def make_index_pages() -> list[dict]:
    archive_links = [
        f'<a href="https://example.org/{archive["archive_name"]}">.zip</a>'
        for archive in downloads()[:-1]
    ]
    edge_cases = [
        '<a href="HTTP://example.org/a/b.zip?x=/y.zip#z">ftp://example.org/c.tar.gz.</a>',
        '<a href="/relative.zip"> <a HREF="https://example.org">https://example.org/dir/ file:///d%20e.zip&amp;',
        '<a HREF="https://example.org/upper.zip">',
        '<a href="https://example.org/upper.ZIP">',
        "href= .zip http://... http://host?q=/no.zip xhttps://example.org/.zip http://example.org/cut-19-.zip",
    ]
    pages = [
        "\n".join(archive_links),
        "\r".join(edge_cases),
        "\r\n".join(edge_cases + archive_links[:3] * 2),
        "",
        None,
    ]
    return [
        {"page_id": page_id, "url": "https://example.org/", "html": html}
        for page_id, html in enumerate(pages)
    ]


def make_archive_log() -> list[dict]:
    names = [
        "done-19-.zip",
        "done-19-.zip",
        "done-19-.jar",
        "hollow.zip",
        "bad.zip",
        "BZIP-19-.ZIP",
        "null.zip ",
        None,
    ]
    return [{"archive_name": name, "ingested_at": None} for name in names]


def baseline_lines() -> list[dict]:
    return build.baseline_lines(
        length=[
            "(KGS,mean,1)",
            " (KGS,mean,+060) ",
            "(KGS,mean,1.5)",
            "(KGS,count,-3)",
            "(KGS,black,1)",
            "(GoGoD,mean,999999999999999999)",
            "(GoGoD,max,1234567890123456789)",
            "(KGS ,min,0)",
            "(,min,0)",
            "(a(,b),7)",
            "(KGS,max,7)\n",
            "\t",
            "  ",
        ],
        winner=[
            "(KGS,black,0.1)",
            "(KGS,none,7.5E-4)",
            "(KGS,white,.5)",
            "(𝄞,white,1)",
            "(KGS,mean,2)",
            "",
        ],
        other=["(KGS,min,1)"],
    )


def write_tables(data_dir: Path) -> str:
    return build.write_tables(
        data_dir,
        games=make_deliveries(),
        sgf_files=make_game_files(),
        zip_archives=downloads(),
        index_pages=make_index_pages(),
        ingested_archives=make_archive_log(),
        baseline_lines=baseline_lines(),
    )
