"""GTFS-Realtime ``FeedMessage`` classes, built from a descriptor at run time.

Vehicle positions, trip updates and alerts are declared with their required
fields, so parsing a frame that lacks one, or whose parts are damaged, fails.
Any other field (extensions) is kept as an unknown field and ignored.  Field numbers follow the public GTFS-Realtime
specification (proto2).
"""

from __future__ import annotations

from functools import lru_cache

from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

_F = descriptor_pb2.FieldDescriptorProto

# (message, [(field name, number, label, type, message type name)])
_MESSAGES = [
    ("FeedMessage", [
        ("header", 1, _F.LABEL_REQUIRED, _F.TYPE_MESSAGE, "FeedHeader"),
        ("entity", 2, _F.LABEL_REPEATED, _F.TYPE_MESSAGE, "FeedEntity"),
    ]),
    ("FeedHeader", [
        ("gtfs_realtime_version", 1, _F.LABEL_REQUIRED, _F.TYPE_STRING, None),
        ("timestamp", 3, _F.LABEL_OPTIONAL, _F.TYPE_UINT64, None),
    ]),
    ("FeedEntity", [
        ("id", 1, _F.LABEL_REQUIRED, _F.TYPE_STRING, None),
        ("is_deleted", 2, _F.LABEL_OPTIONAL, _F.TYPE_BOOL, None),
        ("trip_update", 3, _F.LABEL_OPTIONAL, _F.TYPE_MESSAGE, "TripUpdate"),
        ("vehicle", 4, _F.LABEL_OPTIONAL, _F.TYPE_MESSAGE, "VehiclePosition"),
        ("alert", 5, _F.LABEL_OPTIONAL, _F.TYPE_MESSAGE, "Alert"),
    ]),
    ("TripUpdate", [
        ("trip", 1, _F.LABEL_REQUIRED, _F.TYPE_MESSAGE, "TripDescriptor"),
        ("stop_time_update", 2, _F.LABEL_REPEATED, _F.TYPE_MESSAGE, "StopTimeUpdate"),
        ("vehicle", 3, _F.LABEL_OPTIONAL, _F.TYPE_MESSAGE, "VehicleDescriptor"),
        ("timestamp", 4, _F.LABEL_OPTIONAL, _F.TYPE_UINT64, None),
        ("delay", 5, _F.LABEL_OPTIONAL, _F.TYPE_INT32, None),
    ]),
    ("StopTimeUpdate", [
        ("stop_sequence", 1, _F.LABEL_OPTIONAL, _F.TYPE_UINT32, None),
        ("arrival", 2, _F.LABEL_OPTIONAL, _F.TYPE_MESSAGE, "StopTimeEvent"),
        ("departure", 3, _F.LABEL_OPTIONAL, _F.TYPE_MESSAGE, "StopTimeEvent"),
        ("stop_id", 4, _F.LABEL_OPTIONAL, _F.TYPE_STRING, None),
    ]),
    ("StopTimeEvent", [
        ("delay", 1, _F.LABEL_OPTIONAL, _F.TYPE_INT32, None),
        ("time", 2, _F.LABEL_OPTIONAL, _F.TYPE_INT64, None),
        ("uncertainty", 3, _F.LABEL_OPTIONAL, _F.TYPE_INT32, None),
    ]),
    ("Alert", [
        ("active_period", 1, _F.LABEL_REPEATED, _F.TYPE_MESSAGE, "TimeRange"),
        ("informed_entity", 5, _F.LABEL_REPEATED, _F.TYPE_MESSAGE, "EntitySelector"),
        ("url", 8, _F.LABEL_OPTIONAL, _F.TYPE_MESSAGE, "TranslatedString"),
        ("header_text", 10, _F.LABEL_OPTIONAL, _F.TYPE_MESSAGE, "TranslatedString"),
        ("description_text", 11, _F.LABEL_OPTIONAL, _F.TYPE_MESSAGE, "TranslatedString"),
    ]),
    ("TimeRange", [
        ("start", 1, _F.LABEL_OPTIONAL, _F.TYPE_UINT64, None),
        ("end", 2, _F.LABEL_OPTIONAL, _F.TYPE_UINT64, None),
    ]),
    ("EntitySelector", [
        ("agency_id", 1, _F.LABEL_OPTIONAL, _F.TYPE_STRING, None),
        ("route_id", 2, _F.LABEL_OPTIONAL, _F.TYPE_STRING, None),
        ("route_type", 3, _F.LABEL_OPTIONAL, _F.TYPE_INT32, None),
        ("trip", 4, _F.LABEL_OPTIONAL, _F.TYPE_MESSAGE, "TripDescriptor"),
        ("stop_id", 5, _F.LABEL_OPTIONAL, _F.TYPE_STRING, None),
    ]),
    ("TranslatedString", [
        ("translation", 1, _F.LABEL_REPEATED, _F.TYPE_MESSAGE, "Translation"),
    ]),
    ("Translation", [
        ("text", 1, _F.LABEL_REQUIRED, _F.TYPE_STRING, None),
        ("language", 2, _F.LABEL_OPTIONAL, _F.TYPE_STRING, None),
    ]),
    ("VehiclePosition", [
        ("trip", 1, _F.LABEL_OPTIONAL, _F.TYPE_MESSAGE, "TripDescriptor"),
        ("position", 2, _F.LABEL_OPTIONAL, _F.TYPE_MESSAGE, "Position"),
        ("current_stop_sequence", 3, _F.LABEL_OPTIONAL, _F.TYPE_UINT32, None),
        ("timestamp", 5, _F.LABEL_OPTIONAL, _F.TYPE_UINT64, None),
        ("stop_id", 7, _F.LABEL_OPTIONAL, _F.TYPE_STRING, None),
        ("vehicle", 8, _F.LABEL_OPTIONAL, _F.TYPE_MESSAGE, "VehicleDescriptor"),
    ]),
    ("TripDescriptor", [
        ("trip_id", 1, _F.LABEL_OPTIONAL, _F.TYPE_STRING, None),
        ("start_time", 2, _F.LABEL_OPTIONAL, _F.TYPE_STRING, None),
        ("start_date", 3, _F.LABEL_OPTIONAL, _F.TYPE_STRING, None),
        ("route_id", 5, _F.LABEL_OPTIONAL, _F.TYPE_STRING, None),
        ("direction_id", 6, _F.LABEL_OPTIONAL, _F.TYPE_UINT32, None),
    ]),
    ("Position", [
        ("latitude", 1, _F.LABEL_REQUIRED, _F.TYPE_FLOAT, None),
        ("longitude", 2, _F.LABEL_REQUIRED, _F.TYPE_FLOAT, None),
        ("bearing", 3, _F.LABEL_OPTIONAL, _F.TYPE_FLOAT, None),
        ("odometer", 4, _F.LABEL_OPTIONAL, _F.TYPE_DOUBLE, None),
        ("speed", 5, _F.LABEL_OPTIONAL, _F.TYPE_FLOAT, None),
    ]),
    ("VehicleDescriptor", [
        ("id", 1, _F.LABEL_OPTIONAL, _F.TYPE_STRING, None),
        ("label", 2, _F.LABEL_OPTIONAL, _F.TYPE_STRING, None),
        ("license_plate", 3, _F.LABEL_OPTIONAL, _F.TYPE_STRING, None),
    ]),
]

_PACKAGE = "transit_realtime"


def _file_descriptor() -> descriptor_pb2.FileDescriptorProto:
    fd = descriptor_pb2.FileDescriptorProto(
        name="transitlens_gtfs_realtime.proto", package=_PACKAGE, syntax="proto2")
    for name, fields in _MESSAGES:
        msg = fd.message_type.add(name=name)
        for fname, number, label, ftype, type_name in fields:
            field = msg.field.add(name=fname, number=number, label=label, type=ftype)
            if type_name:
                field.type_name = f".{_PACKAGE}.{type_name}"
    return fd


@lru_cache(maxsize=1)
def feed_message_class():
    """The ``FeedMessage`` class (built once per Python worker)."""
    pool = descriptor_pool.DescriptorPool()
    pool.Add(_file_descriptor())
    desc = pool.FindMessageTypeByName(f"{_PACKAGE}.FeedMessage")
    return message_factory.GetMessageClass(desc)


def encode_feed(version: str, timestamp: int, entities: list[dict]) -> bytes:
    """Serialise a feed from plain dicts (used to land frames and in tests).

    Each entity is ``{"id": ..., "vehicle": {...}}`` where ``vehicle`` may hold
    ``trip`` (trip_id, route_id), ``position`` (latitude, longitude, bearing,
    speed), ``current_stop_sequence`` and ``vehicle`` (id, label).
    """
    msg = feed_message_class()()
    msg.header.gtfs_realtime_version = version
    msg.header.timestamp = timestamp
    for ent in entities:
        e = msg.entity.add()
        e.id = ent["id"]
        vp = ent.get("vehicle")
        if vp is None:
            continue
        e.vehicle.SetInParent()
        for part in ("trip", "position", "vehicle"):
            if part in vp:
                sub = getattr(e.vehicle, part)
                sub.SetInParent()
                for k, v in vp[part].items():
                    setattr(sub, k, v)
        if "current_stop_sequence" in vp:
            e.vehicle.current_stop_sequence = vp["current_stop_sequence"]
    return msg.SerializeToString()
