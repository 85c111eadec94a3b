from orderlake.llm.quotes import conversations


def test_replies_are_linked_through_their_quotes(spark):
    # The messages are made up for the test.
    rows = [(1, "Shall we meet?\nAt noon."), (2, "Fine.\n\n> Shall we meet?\n> At noon."),
            (3, "Where?\n> Fine.\n>> shall we MEET?\n> > At noon."), (5000, "Shall we meet?\nAt noon."),
            (9000, "No.\n> Shall we meet?\n> At noon."), (9001, "Lost\n> unknown words\n>> Fine."), (9002, None), (9003, ""),
            (9004, "> only a quote"), (20_000, "Late\n> Where?")]
    got = {r.id: (r.conversation, r.depth, r.reply_to, r.text)
           for r in conversations(spark.createDataFrame(rows, "id long, text string"), "id", "text").collect()}
    assert got == {1: (1, 0, None, "Shall we meet?\nAt noon."), 2: (1, 1, 1, "Fine.\n"), 3: (1, 2, 2, "Where?"),
                   5000: (5000, 0, None, "Shall we meet?\nAt noon."), 9000: (5000, 1, 5000, "No."),
                   9001: (1, 2, 2, "Lost"), 9002: (9002, 0, None, ""), 9003: (9003, 0, None, ""),
                   9004: (9004, 0, None, ""), 20_000: (1, 3, 3, "Late")}


def test_long_conversation_and_empty_table(spark):
    rows = [(i, f"turn {i}\n> turn {i - 1}") for i in range(1, 40)]
    frame = spark.createDataFrame(rows, "id long, text string")
    assert {(r.conversation, r.depth) for r in conversations(frame, "id", "text").collect()} == {(1, i) for i in range(39)}
    assert conversations(frame.limit(0), "id", "text").count() == 0


def test_partial_and_interleaved_quotes_are_linked(spark):
    # The messages are made up for the test.
    first = "Hello all,\n\nthe boat leaves from the old\nharbour at nine. Bring warm clothes.\n\nLunch is on board.\n\nThanks"
    rows = [(1, first), (2, "I can not come on that day.\nIs there another trip in June?"), (3, "Unrelated.\nThanks"),
            (10, "Good.\n> Lunch is on board."),  # a paragraph
            (11, "Which ones?\n> Bring warm clothes."),  # a sentence within a line
            (12, "Where?\n> the boat leaves from the old harbour at nine.\n> Bring warm\n> clothes."),  # wrapped anew
            (13, "> Lunch is on board.\nNice.\n> Is there another trip in June?\nYes, on the 4th."),  # two messages
            (14, "Sure\n> Words that no message of this table has in it\n> Thanks"),  # only a common word is known
            (15, "And?\n> Yes, on the 4th.\n>> Is there another trip in June?")]
    got = {r.id: (r.conversation, r.reply_to)
           for r in conversations(spark.createDataFrame(rows, "id long, text string"), "id", "text").collect()}
    assert got == {1: (1, None), 2: (2, None), 3: (3, None), 10: (1, 1), 11: (1, 1), 12: (1, 1), 13: (2, 2),
                   14: (14, None), 15: (2, 13)}


def test_lines_that_introduce_quotes_are_left_out(spark):
    # The messages are made up for the test.
    rows = [(1, "Is the hall free in May?"), (2, "Yes.\n\nOn 3 May 2024, Ann wrote:\n\n> Is the hall free in May?"),
            (3, "Danke!\nAm 4. Mai 2024 um 10:30 schrieb Bo:\n> Yes.\n>\n> On 3 May 2024, Ann wrote:\n>> Is the hall free in May?"),
            (4, "This is what the mayor wrote:\nnothing."), (5, "The mayor wrote:\n\n\n> Is the hall free in May?")]
    got = {r.id: (r.reply_to, r.text.strip())
           for r in conversations(spark.createDataFrame(rows, "id long, text string"), "id", "text").collect()}
    assert got == {1: (None, "Is the hall free in May?"), 2: (1, "Yes."), 3: (2, "Danke!"),
                   4: (None, "This is what the mayor wrote:\nnothing."), 5: (1, "The mayor wrote:")}


def test_short_passages_can_be_let_tell_their_message(spark):
    rows = [(1, "Come at six.\nNoon?"), (2, "Ok\n> Words that no message of this table has in it, and many more of them\n> Noon?")]
    frame = spark.createDataFrame(rows, "id long, text string")
    parent = lambda **limits: {r.id: r.reply_to for r in conversations(frame, "id", "text", **limits).collect()}[2]
    assert parent() is None and parent(least_letters=0) == 1
