"""Wordings of common licences: full texts of the short ones, digests of the long ones, and the notices that refer to them."""

import re

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

BSD_2 = BSD_CONDITIONS + BSD_DISCLAIMER
BSD_3 = BSD_CONDITIONS + BSD_ENDORSEMENT + BSD_DISCLAIMER

# Headings that copies of the short licences carry, besides none; each also with "The" before it.
HEADINGS = {
    "MIT": ("MIT License", "MIT License (MIT)", "Expat License"),
    "ISC": ("ISC License", "ISC License (ISC)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License", "FreeBSD License", "BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License", "Modified BSD License", "Revised BSD License", "BSD License"),
}
# The BSD conditions are numbered or carry marks.
FULL_TEXTS = [("MIT", MIT), ("ISC", ISC), *((name, form) for name, text in (("BSD-2-Clause", BSD_2), ("BSD-3-Clause", BSD_3))
                                            for form in (text, re.sub(r"(?m)^\d\. ", "* ", text)))]

LICENSES = [
    *FULL_TEXTS,
    *((name, f"{the}{heading}\n\n{text}") for name, text in FULL_TEXTS for heading in HEADINGS[name] for the in ("", "The ")),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-3.0-or-later", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-only", "SPDX-License-Identifier: GPL-2.0-only"),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("MPL-2.0", "SPDX-License-Identifier: MPL-2.0"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("BSD-2-Clause", "SPDX-License-Identifier: BSD-2-Clause"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
]

# Digests (see `licenses.digest`) of the long licences' canonical texts: with and without the appendix on how to apply them,
# with either address of the Free Software Foundation, in lines and as one line. They change with the rules for bare texts.
DIGESTS = [
    ("Apache-2.0", "6143bef1d1029e4b1164eb0883da072914e5829c61c7fe5315220d8aab1a5ee6"),
    ("Apache-2.0", "8fc89300d6144d798e99174525314a7abbea202e511feb0823b819c3612a6376"),
    ("Apache-2.0", "b09e48379efb3bf53c5c950d904ebea346e7e8f0320a4d6db6406eebdc0fe1e9"),
    ("CC0-1.0", "a1c5451395262a9c57097cf8ed1be6259bce24f74691c20b350916c920658336"),
    ("GFDL-1.2", "091d3d8b9fecc67ae1858f4c2d21c09ef1757c90b3919f795c6e8ff6e83f8019"),
    ("GFDL-1.2", "7e1a6d7b429cb969a97b30e2204ae40305c02c0c0cdbb69f225f296a666a94ec"),
    ("GFDL-1.3", "02c039ff6013ec01dc618dc26d1a2106e605e7a23bdcda805cc1b3543d57ba83"),
    ("GFDL-1.3", "625dd6df29ae16e9c2fa3605b27d34d8d2c01f9507c69fe4149b2c9aae765562"),
    ("GPL-1.0", "0fd74e6f24738ca0c19c7a9868b74d7ce88749df0e6c8637712f9464fa5bf2aa"),
    ("GPL-1.0", "36d6e013621ed703505fc301aaa9823bf7b5d30c51933eb186086c68c0edb7e8"),
    ("GPL-1.0", "7050490332033357ee315f2535a329e293c2d13d18398c158aa0c1db338c9b41"),
    ("GPL-1.0", "bcb38aa2b8a0b1776101ad89387d706cf24c12d638b887588720591a839339e0"),
    ("GPL-1.0", "cdd79d4a566c19c4b538ccadf1a1532b50b2537533603ca39cb60a4139d1a16b"),
    ("GPL-1.0", "d7498458a581be1ab5070a941c489e87f63108ce934675e0120c235f88fcada0"),
    ("GPL-2.0", "024489c7c03dbd7b50b000b309d57d1ad9fad89d24f14de7ddcf1f085516b820"),
    ("GPL-2.0", "0e28364632087b097fbbe1df3f54551fc600a08ef3df301f453f290b45e88def"),
    ("GPL-2.0", "19d00e4e1eccc5400788f60bf331ea913424f8f17ff57aea66081c495a9611a8"),
    ("GPL-2.0", "8522c85260f2761e626c297e5181d805cd00fe055ef16ca2338d518921154343"),
    ("GPL-2.0", "9482cb08b560cc40b931647bf256332fdb820485cee22d2260e718894f7194f1"),
    ("GPL-2.0", "c84a18dc89c97e4459ec2ad0f726ea3447ad04c5d1ba5a621a1dcbb5a1ce4f4e"),
    ("GPL-2.0", "d1939aa984185a536184d89dccb331f40d33a4905d10ac07dd68e458b13519a0"),
    ("GPL-2.0", "df161707f3beb3439ba2571c1812e37704105bc7c752f6145cd8603b3176b279"),
    ("GPL-2.0", "f8f0e4498ea41282ca0685f014d6ddd5f4365413f9c035e7f52d6c80dcf119e6"),
    ("GPL-2.0", "f9fc899c93bd744c70a0e48c2bc663cb904023ebd364b4db06be4be809ef7119"),
    ("GPL-3.0", "45edc86f292eec71dbadca392f1f18bdfd5bb6a6282344d9638992b552d27a42"),
    ("GPL-3.0", "86a3bd6fedf74203b1be60e365adabb992601ffc38ca227265c398eac0e3cf08"),
    ("GPL-3.0", "93faa81fcb81d305fa152fc7aee510db52c68f96c509b9f81c489023ee8f816e"),
    ("LGPL-2.0", "12b815a2e96c4a054ab49cbc6e86e43cc5acfe42b9029b0c8d730a3d420cad92"),
    ("LGPL-2.0", "29707cf9e35d2c823e79cc5767a98cd6b33ca3b39982078cfb16747790f527f6"),
    ("LGPL-2.0", "4644167a2d957416bb15900d695d3797b4df4f8f93d2849e937cfd165c201f93"),
    ("LGPL-2.0", "5fc778bdf87e4dc889ebdab0b1a37ae51a84aa30dbb73f8c945c823ec2c7841c"),
    ("LGPL-2.0", "ad6117e1ec128df0944481111618a188a6e97c8beac1c2885d0176ce329ef538"),
    ("LGPL-2.0", "b94a920ccced5fef90a3dbf535bec20504252d4a8dcb14996a420af243021ccc"),
    ("LGPL-2.0", "d1325a2fd9c8cc5bb98dabe8468a74349acb359f4b928efa032fb5a75c03e61a"),
    ("LGPL-2.0", "d992bf82a420f885f27216b278bc0e966714175a3f4394eda790313a8b2469b9"),
    ("LGPL-2.0", "f6926cbd839519a95b12d33aa21195ad0f478c6048c208e041d66218f3dbac0a"),
    ("LGPL-2.0", "f9bda98b0ca9bdf887627620cb951ad74c493d05c2280858ffa80498d43f5208"),
    ("LGPL-2.1", "0cba294cb01f47b3e19d2bdc5881b0f6e10675dbb56021e7a5d57c7c4c356b49"),
    ("LGPL-2.1", "0f7fc7b0ef4fe69d2df76dbb8e2eac879a0e0e06e72b9934fdaf5613a568b490"),
    ("LGPL-2.1", "1d34c8ed33dbac82bc4bb3400258e08e5d6bc11a298ae1d8c64f860c5e3943a8"),
    ("LGPL-2.1", "2e855bfe5e2bed583db38779f30970fccea0c62ee2775519c3e95de135207c40"),
    ("LGPL-2.1", "2f3a54a8e8743715fae628bd8b4fd61f76bdabef30967e4537b080ce161a6a68"),
    ("LGPL-2.1", "4cb0a757d858efdedd252d4a0eb87fd9361ad812c440caa7de4f81c9767a0988"),
    ("LGPL-2.1", "86744f13e6b88dd88b308f402d51cb16f82842404975e71b917bea5444b7ff81"),
    ("LGPL-2.1", "88e0475872a397882ba4882c4bf0512ee5fadfb20f71c0c944fe49c118942d96"),
    ("LGPL-2.1", "9399a25c7bf3d1056abba0b7bd3666aa103743270f45e1eff943cf42f74c2e3f"),
    ("LGPL-2.1", "e897f14b263065bbf49c11723b2ad090e0642dac0fa523cce541fe01d2072f96"),
    ("LGPL-3.0", "9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d"),
    ("MPL-1.1", "4baa0fea698a09c914d2fb712a118c58e38adf0a62124a1a107094138837e843"),
    ("MPL-1.1", "7c17d946987e4d6a44843be5db8193334c452175c0e2c30c76ccf466d784ee4f"),
    ("MPL-2.0", "38012e6a06af79770946c2e6f2ab20888eaeaa97943326ae9bf6a7a7bacc9a61"),
]
