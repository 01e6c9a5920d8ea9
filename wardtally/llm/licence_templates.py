"""Templates for common licence names and the standard notices their stewards publish for reuse."""

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies a licence. Names must match in full; notices may match partially."""

    label: str
    text: str
    is_notice: bool = False


BASE_NAMES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)

FURTHER_NAMES = (
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl", "gnu affero general public license"),
    Template("gfdl", "gnu free documentation license"),
    Template("mpl", "mozilla public license"),
    Template("epl", "eclipse public license"),
    Template("bsd-2-clause", "bsd 2 clause"),
    Template("bsd-3-clause", "bsd 3 clause"),
    Template("cc-by", "creative commons attribution"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-nd", "cc by nd"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc0", "cc0 1.0"),
    Template("all-rights-reserved", "all rights reserved"),
)

_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {name} as published by the Free Software Foundation, either version 3 of the License, or (at
    your option) any later version. This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
    PARTICULAR PURPOSE. See the {name} for more details. You should have received a copy of the
    {name} along with this program."""

_APACHE_NOTICE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
    WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License."""

_MIT_NOTICE = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software."""

_BSD_TWO_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer. 2.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""

_ISC_NOTICE = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies."""

_MPL_NOTICE = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
    https://mozilla.org/MPL/2.0/."""

_UNLICENSE_NOTICE = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software, either in source code form or
    as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""

NOTICES = tuple(
    Template(label, text, is_notice=True)
    for label, text in {
        "gpl": _GNU_NOTICE.format(name="GNU General Public License"),
        "lgpl": _GNU_NOTICE.format(name="GNU Lesser General Public License"),
        "agpl": _GNU_NOTICE.format(name="GNU Affero General Public License"),
        "apache": _APACHE_NOTICE,
        "mit": _MIT_NOTICE,
        "bsd-2-clause": _BSD_TWO_CLAUSES,
        "bsd-3-clause": _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE,
        "isc": _ISC_NOTICE,
        "mpl": _MPL_NOTICE,
        "unlicense": _UNLICENSE_NOTICE,
    }.items()
)

TEMPLATES = BASE_NAMES + FURTHER_NAMES + NOTICES
