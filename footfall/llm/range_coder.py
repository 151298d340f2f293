"""Compress a block of token ids with an adaptive context-mixing range coder.

Three models predict the next id. Order 0 tracks the frequencies of all ids so far. Orders 1 and 2
each predict the id that has tended to follow the previous one or two ids. Their predictions are mixed
linearly, with weights learnt for each combination of the two confidences, and the
mixed distribution drives the arithmetic coding. The decoder makes the same updates from the ids it
has decoded, so no model is stored and every block starts with a fresh model.

A block is split into lanes of consecutive ids. Each lane has its own coder, and all lanes
share the models and advance in lockstep, so one vectorised operation codes thousands of ids.

Block format, little-endian: "TKB1", the number of ids, the alphabet size, the CRC-32 of
the ids as 32-bit integers, the number of 32-bit words per lane (16 bits each), the words lane
by lane, and the CRC-32 of all preceding bytes.
"""

import struct
import zlib

import numpy as np

MAX_ALPHABET = 2**19

_MAGIC = b"TKB1"
_HEADER = struct.Struct("<4sIII")

# Prime, because lanes in phase with periodic text would all hit each context at once, before the model learns it.
_IDS_PER_LANE = 509

# Probabilities are fixed-point integers scaled by 2**30: an order-0 frequency times a mixing weight.
_FREQUENCY_BITS, _WEIGHT_BITS = 20, 10
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_TOTAL = 1 << _TOTAL_BITS

# A coder's range uses at most 62 bits, leaving room for a carry, and is renormalised by one word when below 2**30.
_WORD_BITS = 32
_FULL_RANGE = 1 << (_TOTAL_BITS + _WORD_BITS)

_ORDER_2_SLOTS = 2**18
_STEPS_PER_REFRESH = 64


class CorruptBlockError(ValueError):
    """Raised when a block's bytes or decoded ids don't match their checksum."""


def encode_block(ids: np.ndarray, alphabet_size: int) -> bytes:
    """Compress token ids into a block. All ids must be less than `alphabet_size`."""
    if (
        not 0 < alphabet_size <= MAX_ALPHABET
        or len(ids)
        and not 0 <= ids.min() <= ids.max() < alphabet_size
    ):
        raise ValueError(f"ids must lie within an alphabet of at most {MAX_ALPHABET}")
    lanes, steps = _lane_shape(len(ids))
    model = _Mixer(alphabet_size, lanes)
    low = np.zeros(lanes, np.int64)
    width = np.full(lanes, _FULL_RANGE - 1)
    words = np.zeros((steps + 1) * lanes, np.int64)
    cursor = np.arange(lanes)
    for column in (
        np.pad(ids, (0, lanes * steps - len(ids))).reshape(lanes, steps).T.copy()
    ):
        model.predict()
        start, size = model.observe(column.astype(np.int32))
        width >>= _TOTAL_BITS
        low += width * start
        width *= size
        renorm_lanes = np.flatnonzero(width < _TOTAL)
        renorm_low = low[renorm_lanes]
        positions = cursor[renorm_lanes]
        words[positions] = renorm_low >> _TOTAL_BITS
        cursor[renorm_lanes] = positions + lanes
        low[renorm_lanes] = (renorm_low & (_TOTAL - 1)) << _WORD_BITS
        width[renorm_lanes] <<= _WORD_BITS
    words[cursor] = -(-low >> _TOTAL_BITS)

    word_counts = cursor // lanes + 1
    words = words.reshape(-1, lanes)[: word_counts.max()]
    for row in range(len(words) - 1, 0, -1):
        words[row - 1] += words[row] >> _WORD_BITS
    stream = words.astype("<u4").T[np.arange(len(words)) < word_counts[:, None]]
    body = (
        _HEADER.pack(_MAGIC, len(ids), alphabet_size, _crc32(ids))
        + word_counts.astype("<u2").tobytes()
        + stream.tobytes()
    )
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into unsigned 32-bit token ids. Raises CorruptBlockError rather than returning corrupt data."""
    if not block.startswith(_MAGIC) or zlib.crc32(block[:-4]) != int.from_bytes(
        block[-4:], "little"
    ):
        raise CorruptBlockError("the block's bytes don't match their checksum")
    _, num_ids, alphabet_size, checksum = _HEADER.unpack_from(block)
    lanes, steps = _lane_shape(num_ids)
    word_counts = np.frombuffer(block, "<u2", lanes, _HEADER.size).astype(np.int64)
    stream = np.frombuffer(block[:-4], "<u4", offset=_HEADER.size + 2 * lanes)

    # Zero-pad each lane. After a lane's first 62 bits, reads are offset from its word boundaries by two bits.
    words = np.insert(stream, np.repeat(np.cumsum(word_counts), 2), 0)
    cursor = np.cumsum(word_counts + 2) - word_counts - 1
    code = (words[cursor - 1].astype(np.int64) << _TOTAL_BITS) | (words[cursor] >> 2)
    words = (words[:-1] << _TOTAL_BITS) | (words[1:] >> 2)

    model = _Mixer(alphabet_size, lanes)
    width = np.full(lanes, _FULL_RANGE - 1)
    columns = np.empty((steps, lanes), "<u4")
    for column in columns:
        model.predict()
        width >>= _TOTAL_BITS
        column[:] = decoded_ids = model.find((code // width).astype(np.int32))
        start, size = model.observe(decoded_ids)
        code -= width * start
        width *= size
        renorm_lanes = np.flatnonzero(width < _TOTAL)
        positions = cursor[renorm_lanes]
        code[renorm_lanes] = (code[renorm_lanes] << _WORD_BITS) | words[positions]
        cursor[renorm_lanes] = positions + 1
        width[renorm_lanes] <<= _WORD_BITS

    ids = columns.T.ravel()[:num_ids]
    if _crc32(ids) != checksum:
        raise CorruptBlockError("the decoded ids don't match their checksum")
    return ids


class _NextIdPredictor:
    """Maps each context to a predicted next id and a confidence from 0 to 3, packed into one integer."""

    def __init__(self, slots: int):
        self._table = np.zeros(slots, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        self._contexts = contexts
        entries = self._table.take(contexts)
        self.expected, self.confidence = entries >> 2, entries & 3

    def update(self, ids: np.ndarray, is_hit: np.ndarray) -> None:
        """Increment the confidence on a hit and decrement it on a miss. A miss at zero confidence replaces the id."""
        confidence = self.confidence + (is_hit.view(np.int8) * 2 - 1)
        expected = self.expected + (ids - self.expected) * (confidence < 0)
        self._table[self._contexts] = (expected << 2) | np.minimum(
            np.maximum(confidence, 0), 3
        )


class _Mixer:
    """Models the mixed distribution of each lane's next id. Integer arithmetic keeps it identical across machines."""

    _SITUATIONS = 32

    def __init__(self, alphabet_size: int, lanes: int):
        self._orders = _NextIdPredictor(alphabet_size), _NextIdPredictor(_ORDER_2_SLOTS)
        self._last = self._last_but_one = np.zeros(lanes, np.int64)
        self._counts = np.zeros(alphabet_size, np.int64)
        self._uncounted = [self._last[:1]]
        self._credit = np.full((3, self._SITUATIONS), 1 << _WEIGHT_BITS)
        self._step = 0
        self._refresh_frequencies()
        self._refresh_weights()

    def predict(self) -> None:
        order1, order2 = self._orders
        order1.look_up(self._last)
        order2.look_up(
            (self._last_but_one * 40_503 + self._last) & (_ORDER_2_SLOTS - 1)
        )
        mixer_context = (
            order1.confidence * 8
            + order2.confidence * 2
            + (order1.expected == order2.expected)
        )
        self._situation = mixer_context.astype(np.int64)
        self._scale, *self._masses = (
            weights.take(self._situation) for weights in self._weights
        )

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain `targets`: subtract the order-1 and order-2 masses, then use order 0."""
        if self._owners is None:
            ids = np.arange(
                len(self._counts), dtype=np.min_scalar_type(len(self._counts))
            )
            self._owners = np.repeat(ids, self._frequencies)
        (order1, order2), (order1_mass, order2_mass) = self._orders, self._masses
        order2_is_lower = order2.expected < order1.expected
        order1_start = (
            self._scale * self._starts.take(order1.expected)
            + order2_mass * order2_is_lower
        )
        order2_start = (
            self._scale * self._starts.take(order2.expected)
            + order1_mass * ~order2_is_lower
        )
        mass_below = np.minimum(np.maximum(targets - order1_start, 0), order1_mass)
        mass_below += np.minimum(np.maximum(targets - order2_start, 0), order2_mass)
        return self._owners.take((targets - mass_below) // self._scale).astype(np.int32)

    def observe(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's interval in the predicted distribution, and update the model."""
        self._last, self._last_but_one = ids.astype(np.int64), self._last
        start = self._scale * self._starts.take(self._last)
        contributions = [self._scale * self._frequencies.take(self._last)]
        for predictor, mass in zip(self._orders, self._masses):
            is_hit = ids == predictor.expected
            start += mass * (ids > predictor.expected)
            contributions.append(mass * is_hit)
            predictor.update(ids, is_hit)
        size = contributions[0] + contributions[1] + contributions[2]

        self._uncounted.append(self._last)
        self._step += 1
        if self._step < 16 or self._step % 16 == 0:
            self._give_credit(contributions, size)
        if self._step.bit_count() == 1 or self._step % _STEPS_PER_REFRESH == 0:
            self._refresh_frequencies()
        return start, size

    def _give_credit(self, contributions: list[np.ndarray], size: np.ndarray) -> None:
        """Run one online expectation-maximisation step, accumulating each order's responsibility for the observed id."""
        self._credit -= self._credit >> 2
        for responsibilities, contribution in zip(self._credit, contributions):
            np.add.at(
                responsibilities,
                self._situation,
                (contribution.astype(np.int64) << _WEIGHT_BITS) // size,
            )
        self._refresh_weights()

    def _refresh_weights(self) -> None:
        total_weight, min_weight = 1 << _WEIGHT_BITS, 4
        _, order1_weight, order2_weight = (
            min_weight
            + self._credit * (total_weight - 3 * min_weight) // self._credit.sum(axis=0)
        ).astype(np.int32)
        self._weights = (
            total_weight - order1_weight - order2_weight,
            order1_weight << _FREQUENCY_BITS,
            order2_weight << _FREQUENCY_BITS,
        )

    def _refresh_frequencies(self) -> None:
        self._counts += np.bincount(
            np.concatenate(self._uncounted), minlength=len(self._counts)
        )
        self._uncounted = []
        remaining_mass = (1 << _FREQUENCY_BITS) - len(self._counts)
        self._frequencies = (
            1 + self._counts * remaining_mass // self._counts.sum()
        ).astype(np.int32)
        self._starts = np.cumsum(self._frequencies, dtype=np.int32) - self._frequencies
        self._owners = None


def _lane_shape(num_ids: int) -> tuple[int, int]:
    """Return the number of lanes and the ids per lane for a block of `num_ids` ids."""
    lanes = max(1, -(-num_ids // _IDS_PER_LANE))
    return lanes, -(-num_ids // lanes)


def _crc32(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
