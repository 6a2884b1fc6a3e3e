"""Text templates for detecting common licences."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence text and the ``label`` assigned to its matches.

    A ``phrase`` must match word for word. Other templates allow partial matches, provided these include
    all ``key_words``, which distinguish the template from other licence notices.
    """

    label: str
    text: str
    key_words: str = ""
    phrase: bool = False


# Short phrases that indicate a licence regardless of context.
PHRASES = (
    Template("cc-by", "CC BY", phrase=True),
    Template("gpl", "General Public License", phrase=True),
    Template("reserved", "All rights reserved", phrase=True),
)

# One-line statements and the standard notices published by the licence stewards.
NOTICES = (
    Template(
        "agpl", "under the terms of the GNU Affero General Public License", "Affero"
    ),
    Template("apache", "Licensed under the Apache License, Version 2.0", "Apache"),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "Apache",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template(
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
        "Attribution",
    ),
    Template("cc-by-nc", "CC BY-NC", "NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial", "NonCommercial"),
    Template("cc-by-nd", "CC BY-ND", "ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives", "NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA", "SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", "ShareAlike"),
    Template("cc0", "CC0 1.0 Universal Public Domain Dedication", "CC0"),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        "GNU",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template(
        "lgpl", "under the terms of the GNU Lesser General Public License", "Lesser"
    ),
    Template("mit", "Released under the MIT License", "MIT License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered",
    ),
)
