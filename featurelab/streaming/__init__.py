"""Tables that follow a stream of rows: trailing averages, the training table and current scores.

Spark keeps what a key has received as streaming state. A micro-batch sees the keys that it
touched and writes only the rows that these change, into a folder of its own. A batch that runs again after a
failure replaces its folder, so restarts neither lose nor double count rows.
"""
