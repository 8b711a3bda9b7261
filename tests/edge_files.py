"""Hand-written landing files that reach every validation rule.

All rows are made up for the tests.  The as-of date 2024-03-02 puts the
lookback start at 2024-03-01 00:00.
"""

from __future__ import annotations

import datetime as dt

MOVEMENTS = """container_id,shipment_id,terminal_id,arrival_time,departure_time,status,gate_id,crane_id,weight
C1,S1,T1,2024-03-01 08:00:00,2024-03-02 10:00:00,gate_out,G1,K1,1200.5
C2,S1,T1,2024-03-01 10:59:00,2024-03-01 11:01:00,Loaded,G1,K2,heavy
C3,S2,T2,2024-03-01 10:50:00,2024-03-01 10:10:00,yard,G2,K1,900
C4,S9,NULL,2024-03-02 00:00:00,2024-03-02 05:00:00,yard,G2,K2,-12.5
C1,S3,T2,2024-02-20 06:00:00,2024-02-20 09:00:00,yard,G1,K1,"1,100"
C5,S4,T1,2024-03-01 23:59:59,2024-03-02 00:00:00,yard,G1,K1,700

,S1,T1,n/a,2024-03-01 12:00:00,yard,G1,K1,500
C7,null,T1,2024-03-01 09:00:00,2024-03-01 12:00:00,yard,G1,K1,500
C8,S1,T1,2024-02-30 09:00:00,2024-03-01 12:00:00,yard,G1,K1,500
C9,"",T1,2024-03-01 09:00:00,,yard,G1,K1,500
C10,S2,T2,2024-03-01 11:01:00,2024-03-01 10:59:00,yard,G2,K2,500"""

SHIPMENTS = "\n".join([
    "shipment_id,vessel_name,carrier,origin_port,destination_port,eta,etd,voyage_no",
    'S1,"Aurora, II",NORTH,P1,P2,2024-03-01 08:00:00,2024-03-02 20:00:00,V1',
    'S2,"The ""Tern""",SOUTH,P3,P2,2024-03-01 09:00:00,2024-03-01 09:00:00,V2',
    "S3,Petrel,NORTH,P1,P2,2024-02-20 07:00:00,2024-02-21 07:00:00,V3",
    "S4,Skua,SOUTH,P4,P2,2024-03-02 06:00:00,2024-03-03 06:00:00,V4",
    "S5,Fulmar,EAST,P5,P2,2024-03-02 06:00:00,2024-03-03 06:00:00,V5",
    "NULL,Gannet,EAST,P5,P2,2024-03-02 06:00:00,2024-03-03 06:00:00,V6",
    "S6,Gannet,EAST,P5,P2,tbd,2024-03-03 06:00:00,V7",
    "S7,Gannet,EAST,P5,P2,2024-03-02 06:00:00,,V8",
    "S8,Gannet,EAST,P5,P2,2024-03-02 06:00:00,2024-03-02 05:59:59,V9",
])

CUSTOMS = """container_id,import_export,clearance_status,clearance_time,officer_id,tariff_code
C1,IMPORT,HOLD,2024-03-01 09:00:00,O1,0101
C1,IMPORT,CLEARED,2024-03-02 08:59:00,O1,0101
C2,EXPORT,cleared,2024-03-02 11:00:00,O2,8471
C99,IMPORT,SCAN_REQUIRED,2024-03-02 12:00:00,O2,8471
,IMPORT,HOLD,2024-03-02 12:00:00,O3,8471
C3,IMPORT,HOLD,pending,O3,8471
C3,IMPORT,null,2024-03-02 12:00:00,O3,8471
C4,IMPORT,REJECTED,2024-03-02 12:00:00,O3,8471"""

FILES = {
    "container_movement_1.csv": MOVEMENTS,
    "shipment_details_1.csv": SHIPMENTS,
    "customs_data_1.csv": CUSTOMS,
}

AS_OF = "2024-03-02"
NOW = "2024-03-02 06:00:00"
LANDED = dt.datetime(2024, 3, 2, 1, 0, 0)


def lines_frame(spark, files=None, landed=LANDED, crlf=False):
    rows = []
    for name, text in (files or FILES).items():
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((name, landed, i, line + ("\r" if crlf else "")))
    return spark.createDataFrame(
        rows, "file_name string, landed_at timestamp_ntz, line_no int, line string")
