"""Default phrases and templates for license detection, each mapped to its label."""

# License names, matched wherever their words appear consecutively.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Distinctive sentences from the licenses, and the notices commonly used to refer to them.
TEMPLATES = {
    "Licensed under the Apache License, Version 2.0": "apache",
    "Unless required by applicable law or agreed to in writing, software distributed under the"
    " License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS": "apache",
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met": "bsd",
    "Licensed under CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Licensed under CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC0 1.0 Universal": "cc0",
    "Licensed under CC BY": "creative-commons",
    "Licensed under a Creative Commons Attribution License": "creative-commons",
    "This program is free software: you can redistribute it and/or modify it under the terms of"
    " the GNU General Public License as published by the Free Software Foundation": "gpl",
    "Licensed under the GNU General Public License": "gpl",
    "GNU Affero General Public License": "agpl",
    "GNU Lesser General Public License": "lgpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
    " without fee is hereby granted": "isc",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    " and associated documentation files": "mit",
    "Released under the MIT License": "mit",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl",
    "All rights reserved": "proprietary",
    "This is free and unencumbered software released into the public domain": "unlicense",
}

# DuckDB reference query for the positions of ``PHRASES`` in the ``documents`` table.
NAMED_LICENSES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
places AS (
    SELECT doc_id, n - 1 AS word, CASE
        WHEN words[n:n + 1] = ['mit', 'license'] THEN 'mit'
        WHEN words[n:n + 1] = ['apache', 'license'] THEN 'apache'
        WHEN words[n:n + 2] = ['general', 'public', 'license'] THEN 'gpl'
    END AS label
    FROM (SELECT *, generate_subscripts(words, 1) AS n FROM split)
    WHERE label IS NOT NULL
)
SELECT
    doc_id,
    len(words) AS n_words,
    count(word) AS n_base,
    min(word) AS first_word,
    max(word) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY ALL
"""
