"""The statistical charset guess on mails written in many encodings."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from mailsieve.functions import charset
from mailsieve.plans import detectors
from mailsieve.plans import mailstore as MS
from mailsieve.sources import mailstore as M

# Made-up mail sentences for the test.
RUSSIAN = """Здравствуйте, мы рады сообщить, что вы выиграли большой приз.
Чтобы получить деньги, отправьте нам ваши данные и номер карты.
Завтра состоится встреча отдела продаж в десять часов утра.
Просьба всем подготовить отчёт за прошлый месяц и принести документы.
С уважением, служба поддержки клиентов банка."""
CENTRAL = """Szanowni Państwo, uprzejmie informujemy, że wygrali Państwo nagrodę główną w konkursie.
Aby odebrać pieniądze, prosimy o przesłanie danych oraz numeru konta bankowego jeszcze dziś.
Dobrý den, zasíláme vám fakturu za minulý měsíc, prosíme o zaplacení do příštího týdne.
Děkujeme za vaši důvěru a přejeme hezký zbytek dne, těšíme se na další spolupráci.
Spotkanie zespołu odbędzie się w środę o dziesiątej, proszę przynieść wydrukowane materiały."""
WESTERN = """Nous sommes heureux de vous annoncer que vous avez gagné un prix très spécial.
Répondez dès maintenant, où que vous soyez, s'il vous plaît, à cette adresse.
Sehr geehrte Damen und Herren, wir freuen uns, Ihnen größere Rabatte anbieten zu können.
La reunión de mañana empezará más tarde, habrá más información el próximo año.
Amanhã não há reunião, as informações estão em anexo, atenção às alterações."""
JAPANESE = """お世話になっております。明日の会議は午前十時から第二会議室で行います。
資料を印刷してお持ちください。よろしくお願いいたします。
ご不明な点がございましたら、お気軽にお問い合わせください。
このたびはご注文いただき、まことにありがとうございます。"""
CHINESE = """您好，我们很高兴地通知您，您已经获得了本次活动的大奖。
请在三天之内把您的姓名、电话和银行账号发给我们。
明天上午十点在二楼的会议室开会，请大家带上上个月的报告。
这个问题我们已经看过了，有什么不清楚的地方可以来找我。"""
TEXTS = {
    "windows-1251": RUSSIAN, "koi8-r": RUSSIAN, "iso-8859-5": RUSSIAN, "iso-8859-2": CENTRAL, "windows-1250": CENTRAL,
    "iso-8859-1": WESTERN, "shift_jis": JAPANESE, "euc_jp": JAPANESE, "gb18030": CHINESE,
}


def mails(text, rng, count=40):
    """Some of the sentences, with a plain subject, over 200 bytes in any encoding."""
    lines = text.split("\n")
    return ["Invoice 2024 update\n" + " ".join(rng.choice(lines) for _ in range(rng.randrange(4, 7))) for _ in range(count)]


def test_names_of_encodings(spark):
    rng = random.Random(1)
    rows = [(name, m, bytearray(m.encode(name))) for name, text in TEXTS.items() for m in mails(text, rng)]
    assert min(len(r[2]) for r in rows) > 200
    table = spark.createDataFrame(rows, "name string, text string, content binary")
    read = table.select("name", "text", charset.guess_text(spark, F.col("content")).alias("g"))
    shares = read.groupBy("name").agg(
        F.avg((F.col("name") == F.col("g.charset")).cast("int")).alias("named"),
        F.avg((F.col("text") == F.col("g.text")).cast("int")).alias("same"),
    )
    for r in shares.collect():
        # What reads the same in two encodings may have either name.
        assert r["same"] >= 0.9, r
        assert r["named"] >= 0.9 or r["name"] == "windows-1250", r


def test_marked_plain_and_empty_files(spark):
    cases = [(b"", "utf-8", ""), (b"plain", "utf-8", "plain"), ("é".encode(), "utf-8", "é"), (b"\xff\xfeA\x00", "utf-16", "A"), (b"\xe9t\xe9", "iso-8859-1", "été")]
    table = spark.createDataFrame([(bytearray(b),) for b, _, _ in cases], "content binary").coalesce(1)
    got = [tuple(r["g"]) for r in table.select(charset.guess_text(spark, F.col("content")).alias("g")).collect()]
    assert got == [c[1:] for c in cases]


def test_training_reads_other_encodings(spark):
    store = MS.MailStore("file:/mail", guess_charsets=True)
    rows = [(f"file:/mail/labelled/{label}/a", bytearray(RUSSIAN.encode("koi8-r"))) for label in ("Spam", "Clean")]
    files = spark.createDataFrame(rows, "path string, content binary")
    stop = spark.createDataFrame([("russian", "мы")], "list_name string, word string")
    for r in MS.training_documents(files, stop, store).collect():
        assert "деньги" in r["tokens"] and "мы" not in r["tokens"]
    assert {r["encoding"] for r in M.with_text(files, guess=True).collect()} == {"koi8-r"}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_check_of_own_mail(spark, folder, request):
    rows = detectors.legacy_charset_check(spark, request.getfixturevalue(folder)).collect()
    assert sorted(r["encoding"] for r in rows) == sorted(detectors.LEGACY_CHARSETS)
    for r in rows:
        assert r["share"] == (r["n_right"] / r["n_files"] if r["n_files"] else None)
        assert r["n_files"] < 20 or r["share"] >= 0.9
