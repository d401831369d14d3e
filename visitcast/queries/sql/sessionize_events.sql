WITH ordered AS (
    SELECT
        user_id,
        epoch_us(ts) AS micros,
        event_type,
        row_number() OVER by_time AS place,
        coalesce(micros - lag(micros) OVER by_time > 43200000000, true) AS begins
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    WINDOW by_time AS (PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS FIRST)
), numbered AS (
    SELECT *, count_if(begins) OVER (PARTITION BY user_id ORDER BY place)::BIGINT AS visitnumber FROM ordered
), placed AS (
    SELECT *, row_number() OVER visit AS hitnumber, floor(min(micros) OVER visit / 1e6)::BIGINT AS visitid
    FROM numbered
    WINDOW visit AS (PARTITION BY user_id, visitnumber ORDER BY place)
)
SELECT
    user_id::VARCHAR AS clientid,
    visitnumber,
    visitid,
    strftime(epoch_ms(visitid * 1000), '%Y%m%d') AS visitdate,
    list({
        hitnumber: hitnumber,
        time: (micros - visitid * 1000000) // 1000,
        eventcategory: event_type,
        isinteraction: event_type <> 'error'
    } ORDER BY hitnumber) AS hits
FROM placed
GROUP BY user_id, visitnumber, visitid
