"""Notices by which files state their license, with the phrases that settle each.

Each entry has a label, the words of the notice in their usual order, and phrases that
must stand in a text for the label to apply. Names and years are left out.
"""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    label: str
    text: str
    phrases: tuple[str, ...]


#: Names that tell a license wherever they stand.
NAMES = (
    Notice("mit", "mit license", ("mit license",)),
    Notice("apache", "apache license", ("apache license",)),
    Notice("gpl", "general public license", ("general public license",)),
)

#: Notices that are recognised even where some of their words are changed or missing.
NOTICES = (
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ("permission is hereby granted free of charge", "deal in the software without restriction"),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ("with or without fee is hereby granted",),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
        ("redistribution and use in source and binary forms",),
    ),
    Notice(
        "apache",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ("except in compliance with the license",),
    ),
    Notice(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        ("gnu general public license", "free software foundation"),
    ),
    Notice(
        "lgpl",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation",
        ("lesser general public license",),
    ),
    Notice(
        "agpl",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
        "the Free Software Foundation",
        ("affero general public license",),
    ),
    Notice(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        ("mozilla public license",),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software",
        ("released into the public domain",),
    ),
    Notice("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License.", ("creative commons attribution 4",)),
    Notice("cc-by", "Licensed under CC BY 4.0.", ("cc by 4",)),
    Notice("cc-by-sa", "Licensed under CC BY-SA 4.0.", ("cc by sa",)),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0.", ("cc by nc",)),
    Notice("cc0", "Released under CC0 1.0 Universal.", ("cc0 1 0",)),
)
