"""Hand-derived vectors for masking, parsing and the rule catalogues."""

import pytest
from pyspark.sql import functions as F

from helpers import log_rows
from tarpit.functions import eventtypes as ev
from tarpit.functions.rules import client_class, detect_cloud
from tarpit.operators import classify as K
from tarpit.operators.normalize import normalize_events

# Made-up attacker commands for the test.
# (input, live rule technique, backfill rule technique, live IoC labels)
COMMANDS = [
    ("uname -a", "T1082", "T1082", []),
    ("cat /etc/os-release", "T1082", "T1059.004", []),
    ("lscpu", "T1082", "T1082", []),
    ("ifconfig eth0", "T1016", "T1016", []),
    ("ps aux; grep Miner out", "T1057", "T1057", ["Cryptominer recon"]),
    ("whoami", "T1033", "T1033", []),
    ("mkdir new", "T1033", "T1033", []),
    ("crontab -l", "T1053.003", "T1053.003", []),
    ("df -h", "T1082", "T1059.004", []),
    ("free -m", "T1082", "T1059.004", []),
    ("rm -rf .ssh; echo KEY mdrfckr >> .ssh/authorized_keys", "T1098.004", "T1098.004",
     ["mdrfckr SSH backdoor key", "SSH key injection"]),
    ("nohup ./run", "T1543", "T1543", []),
    ("chattr -i run; nohup ./run", "T1543", "T1222.002", []),
    ("chattr -ia .ssh", "T1222.002", "T1222.002", []),
    ("shred notes.txt", "T1070.004", "T1070.004", []),
    ("pkill xmrig", "T1562.001", "T1562.001", []),
    ("chmod +x ./.cache/run", "T1564.001", "T1564.001", ["Hidden directory dropper"]),
    ("ls TelegramDesktop/tdata", "T1005", "T1005", ["Telegram session theft attempt"]),
    ("locate 0123ABCD", "T1005", "T1059.004", []),
    ("./xmrig -o pool.example", "T1496", "T1496", []),
    ("echo ok", "T1059.004", "T1059.004", []),
    ("UNAME -A", "T1059.004", "T1059.004", []),
    ("netstat -an", "T1016", "T1059.004", []),
]


def _classified(spark, rows, profile):
    ev_df = normalize_events(log_rows(spark, rows))
    rules, sigs = K.PROFILES[profile]
    return K.match_iocs(K.classify_attack(ev_df, rules), sigs).orderBy("byte_offset").collect()


@pytest.mark.parametrize("profile,col", [("live", 1), ("backfill", 2)])
def test_command_rules(spark, profile, col):
    rows = [{"eventid": ev.COMMAND, "input": c[0]} for c in COMMANDS]
    got = _classified(spark, rows, profile)
    assert [r.attack_id for r in got] == [c[col] for c in COMMANDS]


def test_command_iocs_live(spark):
    rows = [{"eventid": ev.COMMAND, "input": c[0]} for c in COMMANDS]
    got = _classified(spark, rows, "live")
    assert [[i.label for i in (r.iocs or [])] for r in got] == [c[3] for c in COMMANDS]


def test_failed_command_profiles(spark):
    cmd = COMMANDS[10][0]
    live = _classified(spark, [{"eventid": ev.COMMAND_FAIL, "input": cmd}], "live")[0]
    back = _classified(spark, [{"eventid": ev.COMMAND_FAIL, "input": cmd}], "backfill")[0]
    assert live.attack_id is None and live.iocs is None
    assert back.attack_id is None
    assert [i.label for i in back.iocs] == ["mdrfckr SSH backdoor key", "SSH key injection"]


def test_null_input_falls_to_unix_shell(spark):
    got = _classified(spark, [{"eventid": ev.COMMAND, "input": None}], "live")[0]
    assert got.attack_id == "T1059.004" and got.iocs is None


def test_logins(spark):
    # Made-up credentials for the test.
    users = [("root", "123456"), ("pi", "pizza"), ("admin", "admin"), ("345gs5662d34", "abc"),
             ("console", "a"), ("Solana", ""), ("guest", None)]
    rows = [{"eventid": ev.LOGIN_FAIL, "username": u, "password": p} for u, p in users]
    got = _classified(spark, rows, "live")
    assert [r.password_hash for r in got] == ["12***6", "pi***a", "ad***n", "ab***c", "a***a", None, None]
    assert [r.password_len for r in got] == [6, 5, 5, 3, 1, 0, None]
    assert [r.attack_id for r in got] == ["T1110.001", "T1110.004", "T1110.001", "T1110.001", "T1110.001",
                                          "T1110.001", "T1110.001"]
    assert [[i.label for i in (r.iocs or [])] for r in got] == [
        [], [], [], ["Mirai botnet credential"], ["Solana node targeting"], [], []]
    ok = _classified(spark, [{"eventid": ev.LOGIN_OK, "username": "pi", "password": "pizza"}], "live")[0]
    assert ok.attack_id == "T1078"


def test_files(spark):
    names = ["redtail.arm7", "RedTail.bin", "CLEAN.sh", "xmrig.tgz", "notes.txt"]
    up = _classified(spark, [{"eventid": ev.UPLOAD, "filename": n} for n in names], "live")
    assert [r.attack_id for r in up] == ["T1496", "T1570", "T1570", "T1496", "T1570"]
    assert [[i.label for i in (r.iocs or [])] for r in up] == [
        ["Redtail cryptominer", "Multi-arch malware dropper"], ["Redtail cryptominer"],
        ["Competing malware cleanup script"], [], []]
    down = _classified(spark, [{"eventid": ev.DOWNLOAD, "url": "http://files.example/" + n} for n in names], "live")
    assert [[i.label for i in (r.iocs or [])] for r in down] == [["Redtail cryptominer"], ["Redtail cryptominer"], [], [], []]


def test_client_classes(spark):
    banners = [("SSH-2.0-libssh_0.12.0", "libssh"), ("SSH-2.0-paramiko_3.4.0", "paramiko"), ("SSH-2.0-Go", "golang"),
               ("SSH-2.0-OpenSSH_9.6p1", "human"), ("SSH-2.0-OpenSSH_7.4", "other_bot"), ("SSH-2.0-zgrab", "other_bot"),
               ("SSH-2.0-PuTTY_Release_0.80", "human"), ("SSH-2.0-OpenSSH_for_Windows_10.0", "human"),
               ("SSH-2.0-Gopher", "other_bot"), (" SSH-2.0-OpenSSH_9.3 ", "other_bot")]
    df = spark.createDataFrame([(b,) for b, _ in banners], "version string")
    got = [r[0] for r in df.select(client_class(F.col("version"))).collect()]
    assert got == [c for _, c in banners]


def test_zgrab_ioc(spark):
    got = _classified(spark, [{"eventid": ev.VERSION, "version": "SSH-2.0-zgrab"}], "live")[0]
    assert [i.label for i in got.iocs] == ["ZGrab internet scanner"]


def test_cloud_detection(spark):
    nets = [("AS16509 Example", "Amazon.com", "AWS"), ("AS16509 Example", "Example Net", "Cloud/VPS"),
            ("AS64500 Example", "TENCENT", "Tencent Cloud"), ("AS64501 Example", "Dawson Cable", "AWS"),
            ("unknown", "Example Net", None), ("AS16509", None, "Cloud/VPS"), (None, None, None)]
    df = spark.createDataFrame([(a, i) for a, i, _ in nets], "as string, isp string")
    got = [r[0] for r in df.select(detect_cloud(F.col("as"), F.col("isp"))).collect()]
    assert got == [c for _, _, c in nets]


def test_addresses_and_times(spark):
    ips = ["203.0.113.9", "172.17.0.1", "2001:db8::1", "::ffff:1.2.3.4", "10.0.0.1", "172.16.0.1", "::1234",
           "1.2.3", "", None, " 240.9.9.9", "240.1.2.3.4"]
    rows = [{"eventid": ev.CONNECT, "src_ip": ip, "dst_port": "22"} for ip in ips]
    got = normalize_events(log_rows(spark, rows)).orderBy("byte_offset").collect()
    assert [r.src_ip for r in got] == ["203.0.x.x", "172.17.x.x", "2001:x:x:x:x:x:x:x", ":x:x:x:x:x:x:x", " 240.9.x.x"]
    assert got[0].dst_port == 22
    stamps = ["2026-04-20T10:00:00.123456Z", "2026-04-20T10:00:00.123Z", "2026-04-20T12:00:00+02:00",
              "2026-04-20T10:00:00", "1768831893", "", "garbage", None, "2026-04-20"]
    rows = [{"eventid": ev.CONNECT, "timestamp": t} for t in stamps]
    got = normalize_events(log_rows(spark, rows)).orderBy("byte_offset").collect()
    assert len(got) == 4
    assert str(got[2].ts) == "2026-04-20 10:00:00" and str(got[3].ts) == "2026-04-20 10:00:00"
    assert got[2].id == "u2-cowrie.session.connect-2026-04-20T12:00:00+02:00"


def test_durations_and_type_fields(spark):
    vals = ["1.5", "1.5s", "abc", None, "12s", " 7"]
    rows = [{"eventid": ev.CLOSED, "duration": d, "dst_port": "22", "input": "x"} for d in vals]
    got = normalize_events(log_rows(spark, rows)).orderBy("byte_offset").collect()
    assert [r.duration for r in got] == [1.5, 1.5, None, None, 12.0, 7.0]
    assert all(r.dst_port is None and r.input is None for r in got)


def test_deterministic_fallback_id(spark):
    rows = [{"eventid": ev.CONNECT, "uuid": None}, {"eventid": ev.CONNECT, "uuid": ""}]
    got = normalize_events(log_rows(spark, rows)).collect()
    assert got[0].id == got[1].id and got[0].id.startswith("anon-")


def test_unicode_word_boundary(spark):
    # 'idé': JavaScript sees a boundary after 'id' because 'é' is not a word character.
    got = _classified(spark, [{"eventid": ev.COMMAND, "input": "idé"}], "live")[0]
    assert got.attack_id == "T1033"
